-- sqrt(count + 3/8), null for a count that is null or negative.
SELECT split, id, list_transform(counts, lambda v: if(v >= 0, sqrt(v + 3 / 8), NULL)) AS features
FROM items
