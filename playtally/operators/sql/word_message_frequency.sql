WITH d AS (SELECT DISTINCT * FROM messages WHERE text IS NOT NULL),
p AS (SELECT message_id, regexp_replace(unnest(string_split(text, ' ')), '[^a-zA-Z0-9]', '', 'g') AS s FROM d)
SELECT lower(s) AS word, count(DISTINCT message_id) AS messages, count(*) AS occurrences
FROM p WHERE s <> '' GROUP BY 1
