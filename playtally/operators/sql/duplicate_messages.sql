SELECT message_id, count(*) AS copies FROM messages GROUP BY 1 HAVING count(*) > 1
