WITH e AS (SELECT DISTINCT * FROM game_actions
           WHERE game IS NOT NULL AND "user" IS NOT NULL AND action.actionType = 'gameEnd'
             AND action.points IS NOT NULL),
b AS (SELECT "user" AS user_id, max(action.points) AS best, count(*) AS finished FROM e GROUP BY 1),
r AS (SELECT rank() OVER (ORDER BY best DESC) AS rank, * FROM b)
SELECT CAST(rank AS BIGINT) AS rank, user_id, best, finished FROM r WHERE rank <= 100
