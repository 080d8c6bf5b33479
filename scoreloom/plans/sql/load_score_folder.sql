-- The accepted lines of the score files, with the classes in order.
SELECT
    path, line_no, model, id,
    x[1] AS class_1, x[2] AS class_2, x[3] AS class_3,
    x[4] AS class_4, x[5] AS class_5, x[6] AS class_6,
    x[7] AS class_7, x[8] AS class_8, x[9] AS class_9
FROM score_lines
