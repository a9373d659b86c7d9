WITH pieces AS (
  SELECT message_id, "user" AS user_id, unnest(string_split(text, ' ')) AS piece,
         unnest(range(len(string_split(text, ' ')))) AS pos
  FROM messages WHERE text IS NOT NULL
), stripped AS (
  SELECT *, regexp_replace(piece, '[^a-zA-Z0-9]', '', 'g') AS s FROM pieces
),
t AS (SELECT user_id, lower(s) AS word FROM stripped WHERE s <> '' AND s NOT IN ('a', 'the', 'in', 'on', 'I', 'he', 'she', 'it', 'there', 'is')),
u AS (SELECT DISTINCT "user" AS user_id FROM messages WHERE "user" IS NOT NULL AND text IS NOT NULL)
SELECT u.user_id, count(t.word) AS tokens, count(DISTINCT t.word) AS distinct_words
FROM u LEFT JOIN t ON t.user_id = u.user_id GROUP BY u.user_id
