WITH pieces AS (
  SELECT message_id, "user" AS user_id, unnest(string_split(text, ' ')) AS piece,
         unnest(range(len(string_split(text, ' ')))) AS pos
  FROM messages WHERE text IS NOT NULL
), stripped AS (
  SELECT *, regexp_replace(piece, '[^a-zA-Z0-9]', '', 'g') AS s FROM pieces
),
c AS (SELECT lower(s) AS word, count(*) AS n FROM stripped WHERE s <> '' GROUP BY 1)
SELECT row_number() OVER (ORDER BY n DESC, word) AS position, n, word FROM c
