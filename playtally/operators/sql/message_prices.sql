WITH u AS (SELECT message_id, "user" AS user_id, CAST(length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS BIGINT) AS units
           FROM messages WHERE text IS NOT NULL)
SELECT message_id, user_id, units, CAST((units + 9) // 10 AS BIGINT) AS blocks,
       CAST(5 + (units + 9) // 10 + CASE WHEN units > 100 THEN 5 ELSE 0 END AS BIGINT) AS cents
FROM u
