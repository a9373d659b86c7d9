WITH p AS (SELECT file_name, line_no, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM word_count_lines),
v AS (SELECT file_name, line_no, f[1] AS word,
             CASE WHEN len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS n,
             len(f) AS nf FROM p)
SELECT file_name, line_no, CASE WHEN nf <> 2 THEN 'fields' ELSE 'count' END AS reason
FROM v WHERE nf <> 2 OR n IS NULL
