-- The accepted lines of the count files.
SELECT
    path, line_no, f[1]::BIGINT AS id, f[2:94]::BIGINT[] AS counts, nullif(f[95], '') AS target
FROM count_lines
WHERE status = 'accepted'
