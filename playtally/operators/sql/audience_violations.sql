SELECT DISTINCT message_id, "user" AS user_id, status, recipient FROM messages
WHERE (status = 'protected' AND recipient = 'all')
   OR (status = 'private' AND recipient IN ('all', 'subscribers'))
