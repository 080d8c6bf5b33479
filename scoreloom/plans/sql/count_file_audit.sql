-- Each count file's lines by status, and its repeated ids.
SELECT
    path,
    any_value(width) IS NOT NULL AS header_ok,
    count(*) FILTER (line_no != 1) AS n_lines,
    count(*) FILTER (status = 'blank') AS n_blank,
    count(*) FILTER (status = 'wrong_width') AS n_wrong_width,
    count(*) FILTER (status = 'bad_value') AS n_bad_value,
    count(*) FILTER (status = 'accepted') AS n_accepted,
    n_accepted - count(DISTINCT try_cast(f[1] AS BIGINT)) FILTER (status = 'accepted')
        AS n_repeated_ids
FROM count_lines
GROUP BY path
