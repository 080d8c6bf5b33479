-- Counts and class indicators of the usable items of a known class.
SELECT
    id, counts::DOUBLE[] AS inputs,
    list_transform(range(1, 10), lambda i: (i = k)::DOUBLE) AS outputs
FROM items JOIN classes ON target = label
WHERE usable
