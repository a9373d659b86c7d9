WITH bills AS (
  WITH u AS (SELECT "user" AS user_id, CAST(length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS BIGINT) AS units
             FROM messages WHERE text IS NOT NULL AND "user" IS NOT NULL),
  c AS (SELECT user_id, 5 + (units + 9) // 10 + CASE WHEN units > 100 THEN 5 ELSE 0 END AS cents FROM u),
  b AS (SELECT user_id, count(*) AS n_messages, CAST(sum(cents) AS BIGINT) AS total FROM c GROUP BY 1),
  bills AS (SELECT user_id, n_messages,
         CAST(round_even(CAST(total * CASE WHEN n_messages > 100 THEN 95 ELSE 100 END AS DECIMAL(38, 4)) / 10000, 2)
              AS DECIMAL(18, 2)) AS amount
  FROM b)
  SELECT * FROM bills
),
games AS (
  SELECT "user" AS u, count(DISTINCT game) AS games,
         count(*) FILTER (WHERE action.actionType = 'gameEnd') AS finished,
         count(*) FILTER (WHERE action.actionType = 'gameEnd' AND action.gameStatus = 'WIN') AS wins
  FROM game_actions WHERE game IS NOT NULL GROUP BY 1),
sent AS (SELECT "user" AS u, count(text) AS sent FROM messages GROUP BY 1),
received AS (SELECT recipient AS u, count(*) AS received FROM messages
             WHERE recipient NOT IN ('all', 'subscribers', 'self') GROUP BY 1),
people AS (SELECT u FROM games UNION SELECT u FROM sent UNION SELECT u FROM received)
SELECT people.u AS user_id, coalesce(games, 0) AS games, coalesce(finished, 0) AS finished, coalesce(wins, 0) AS wins,
       coalesce(sent, 0) AS sent, coalesce(received, 0) AS received, coalesce(amount, 0.00)::DECIMAL(18, 2) AS amount
FROM people LEFT JOIN games USING (u) LEFT JOIN sent USING (u) LEFT JOIN received USING (u)
     LEFT JOIN bills ON bills.user_id = people.u
WHERE people.u IS NOT NULL
