-- Every training score row beside its item's label.
SELECT s.*, target, t.id IS NOT NULL AS known_id
FROM train_scores s LEFT JOIN train_counts t ON s.id = t.id
