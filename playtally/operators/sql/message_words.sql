WITH pieces AS (
  SELECT message_id, "user" AS user_id, unnest(string_split(text, ' ')) AS piece,
         unnest(range(len(string_split(text, ' ')))) AS pos
  FROM messages WHERE text IS NOT NULL
), stripped AS (
  SELECT *, regexp_replace(piece, '[^a-zA-Z0-9]', '', 'g') AS s FROM pieces
)
SELECT message_id, user_id, CAST(pos AS INT) AS piece, lower(s) AS word, s IN ('a', 'the', 'in', 'on', 'I', 'he', 'she', 'it', 'there', 'is') AS is_stop
FROM stripped WHERE s <> ''
