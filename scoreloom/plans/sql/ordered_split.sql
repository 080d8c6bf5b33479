-- Held out beyond the first three quarters of the rows by id.
SELECT id, target, row_number() OVER (ORDER BY id) > 3 * count(*) OVER () // 4 AS held_out
FROM train_counts
