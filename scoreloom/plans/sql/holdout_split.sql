-- Held out when the first 32 bits of the id's seeded digest are in the lowest quarter.
SELECT id, target, ('0x' || left(md5('42:' || id), 8))::BIGINT / pow(2, 32) < 0.25 AS held_out
FROM train_counts
