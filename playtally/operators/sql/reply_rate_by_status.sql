SELECT status, count(*) AS messages, count(in_response) AS replies,
       count(in_response) / count(*) AS reply_rate
FROM messages GROUP BY 1
