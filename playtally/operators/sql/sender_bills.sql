WITH u AS (SELECT "user" AS user_id, CAST(length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS BIGINT) AS units
           FROM messages WHERE text IS NOT NULL AND "user" IS NOT NULL),
c AS (SELECT user_id, 5 + (units + 9) // 10 + CASE WHEN units > 100 THEN 5 ELSE 0 END AS cents FROM u),
b AS (SELECT user_id, count(*) AS n_messages, CAST(sum(cents) AS BIGINT) AS total FROM c GROUP BY 1),
bills AS (SELECT user_id, n_messages,
       CAST(round_even(CAST(total * CASE WHEN n_messages > 100 THEN 95 ELSE 100 END AS DECIMAL(38, 4)) / 10000, 2)
            AS DECIMAL(18, 2)) AS amount
FROM b)
SELECT * FROM bills
