-- Each model's latest scores at exactly the template's ids.
SELECT
    model, id, written_at IS NOT NULL AS scored,
    x[1] AS class_1, x[2] AS class_2, x[3] AS class_3,
    x[4] AS class_4, x[5] AS class_5, x[6] AS class_6,
    x[7] AS class_7, x[8] AS class_8, x[9] AS class_9
FROM (SELECT model, id FROM models, submission_template) LEFT JOIN latest USING (model, id)
