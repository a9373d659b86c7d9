WITH d AS (SELECT DISTINCT message_id, status, in_response FROM messages),
g AS (SELECT r.status, r.message_id - r.in_response AS gap
      FROM d r JOIN d p ON p.message_id = r.in_response
      WHERE r.in_response < r.message_id)
SELECT status, count(*) AS replies, min(gap) AS min_gap, max(gap) AS max_gap, avg(gap) AS mean_gap
FROM g GROUP BY status
