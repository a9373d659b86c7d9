SELECT recipient, count(DISTINCT message_id) AS messages, count(DISTINCT "user") AS senders
FROM messages WHERE recipient IS NOT NULL AND recipient NOT IN ('all', 'subscribers', 'self')
GROUP BY 1
