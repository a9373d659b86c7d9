WITH d AS (SELECT DISTINCT * FROM messages)
SELECT r.message_id, r.in_response AS in_response_to, p."user" AS parent_user_id,
       CASE WHEN p.message_id IS NULL THEN 'dangling'
            WHEN r.in_response = r.message_id THEN 'self'
            WHEN r.in_response > r.message_id THEN 'forward' ELSE 'earlier' END AS link
FROM d r LEFT JOIN d p ON p.message_id = r.in_response
WHERE r.in_response IS NOT NULL
