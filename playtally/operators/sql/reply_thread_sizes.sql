WITH RECURSIVE d AS (SELECT DISTINCT * FROM messages),
par AS (SELECT c.message_id, p.message_id AS parent FROM d c
        LEFT JOIN d p ON p.message_id = c.in_response AND p.message_id < c.message_id),
walk AS (
  SELECT message_id, message_id AS root_id, CAST(0 AS BIGINT) AS depth FROM par WHERE parent IS NULL
  UNION ALL
  SELECT par.message_id, walk.root_id, walk.depth + 1 FROM par JOIN walk ON par.parent = walk.message_id
)
SELECT root_id, count(*) AS messages, max(depth) AS max_depth, count(DISTINCT d."user") AS participants
FROM walk JOIN d USING (message_id) GROUP BY root_id HAVING count(*) > 1
