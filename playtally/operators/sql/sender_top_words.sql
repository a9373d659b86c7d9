WITH pieces AS (
  SELECT message_id, "user" AS user_id, unnest(string_split(text, ' ')) AS piece,
         unnest(range(len(string_split(text, ' ')))) AS pos
  FROM messages WHERE text IS NOT NULL
), stripped AS (
  SELECT *, regexp_replace(piece, '[^a-zA-Z0-9]', '', 'g') AS s FROM pieces
),
c AS (SELECT user_id, lower(s) AS word, count(*) AS n FROM stripped
      WHERE s <> '' AND s NOT IN ('a', 'the', 'in', 'on', 'I', 'he', 'she', 'it', 'there', 'is') AND user_id IS NOT NULL GROUP BY 1, 2),
m AS (SELECT *, max(n) OVER (PARTITION BY user_id) AS top FROM c)
SELECT user_id, string_agg(word, ', ' ORDER BY word) AS words, max(n) AS n
FROM m WHERE n = top GROUP BY user_id
