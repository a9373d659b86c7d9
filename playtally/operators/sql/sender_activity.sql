SELECT "user" AS user_id, count(*) AS messages, count(DISTINCT message_id) AS distinct_messages,
       count(in_response) AS replies,
       count(*) FILTER (WHERE status = 'public') AS public,
       count(*) FILTER (WHERE status = 'protected') AS protected,
       count(*) FILTER (WHERE status = 'private') AS private,
       count(*) FILTER (WHERE recipient IS NOT NULL AND recipient NOT IN ('all', 'subscribers', 'self')) AS direct
FROM messages WHERE "user" IS NOT NULL GROUP BY 1
