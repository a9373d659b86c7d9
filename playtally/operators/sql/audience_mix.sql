WITH k AS (SELECT status, CASE WHEN recipient IN ('all', 'subscribers', 'self') THEN recipient
                               WHEN recipient IS NOT NULL THEN 'user' END AS recipient_kind
           FROM messages),
c AS (SELECT status, recipient_kind, count(*) AS n FROM k GROUP BY 1, 2)
SELECT status, recipient_kind, n, n / sum(n) OVER (PARTITION BY status) AS share,
       CASE WHEN recipient_kind IS NULL THEN NULL
            WHEN status = 'public' THEN true
            WHEN status = 'protected' THEN recipient_kind <> 'all'
            WHEN status = 'private' THEN recipient_kind IN ('user', 'self') END AS allowed
FROM c
