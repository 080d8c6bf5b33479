-- The Anscombe transform of every count that is present and not negative.
SELECT
    split, id,
    list_transform(counts, lambda v: CASE WHEN v >= 0 THEN 2 * sqrt(v::DOUBLE + 3 / 8) END) AS features
FROM items
