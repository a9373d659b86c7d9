WITH u AS (SELECT CAST(length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS BIGINT) AS units FROM messages WHERE text IS NOT NULL),
c AS (SELECT CAST(5 + (units + 9) // 10 + CASE WHEN units > 100 THEN 5 ELSE 0 END AS BIGINT) AS cents FROM u)
SELECT cents, count(*) AS messages, count(*) * cents AS total_cents FROM c GROUP BY cents
