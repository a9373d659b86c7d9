WITH w AS (
  SELECT DISTINCT message_id, lower(piece) AS word
  FROM (SELECT message_id, regexp_replace(unnest(string_split(text, ' ')), '[^a-zA-Z0-9]', '', 'g') AS piece
        FROM messages WHERE text IS NOT NULL)
  WHERE piece <> ''),
k AS (SELECT *, (row_number() OVER (PARTITION BY word ORDER BY message_id) - 1) // 1000 AS block FROM w)
SELECT word, block, count(*) AS messages, min(message_id) AS first_id, max(message_id) AS last_id,
       string_agg(message_id::VARCHAR, ' ' ORDER BY message_id) AS message_ids
FROM k GROUP BY word, block
