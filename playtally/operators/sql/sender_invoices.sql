WITH u AS (SELECT "user" AS user_id, CAST(floor(message_id / 1000) AS BIGINT) AS period,
                  CAST(length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS BIGINT) AS units
           FROM messages WHERE text IS NOT NULL AND "user" IS NOT NULL),
p AS (SELECT user_id, period, count(*) AS n_messages,
             sum(5 + (units + 9) // 10 + CASE WHEN units > 100 THEN 5 ELSE 0 END) AS cents FROM u GROUP BY 1, 2),
t AS (SELECT user_id, period, n_messages, CAST(sum(n_messages) OVER w AS BIGINT) AS total_messages, sum(cents) OVER w AS total
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY period)),
b AS (SELECT *, CAST(round_even(CAST(total * CASE WHEN total_messages > 100 THEN 95 ELSE 100 END AS DECIMAL(38, 4)) / 10000, 2)
                     AS DECIMAL(18, 2)) AS balance FROM t)
SELECT user_id, period, n_messages, total_messages,
       CAST(balance - coalesce(lag(balance) OVER (PARTITION BY user_id ORDER BY period), 0) AS DECIMAL(18, 2)) AS amount
FROM b
