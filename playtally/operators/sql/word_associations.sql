WITH m AS (SELECT DISTINCT message_id, text FROM messages WHERE text IS NOT NULL),
w AS (
  SELECT DISTINCT message_id, lower(piece) AS word
  FROM (SELECT message_id, regexp_replace(unnest(string_split(text, ' ')), '[^a-zA-Z0-9]', '', 'g') AS piece FROM m)
  WHERE piece <> '' AND piece NOT IN ('a', 'the', 'in', 'on', 'I', 'he', 'she', 'it', 'there', 'is')),
n AS (SELECT count(*) AS n FROM m),
f AS (SELECT word, count(*) AS n FROM w GROUP BY word),
p AS (SELECT a.word AS word_a, b.word AS word_b, count(*) AS together
      FROM w AS a JOIN w AS b ON a.message_id = b.message_id AND a.word < b.word GROUP BY ALL)
SELECT word_a, word_b, together,
       CAST(together AS DOUBLE) * n.n / (CAST(a.n AS DOUBLE) * CAST(b.n AS DOUBLE)) AS lift
FROM p, n, f AS a, f AS b
WHERE a.word = word_a AND b.word = word_b AND together * 1000 >= n.n
