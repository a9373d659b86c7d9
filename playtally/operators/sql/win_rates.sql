WITH e AS (SELECT DISTINCT * FROM game_actions
           WHERE game IS NOT NULL AND "user" IS NOT NULL AND action.actionType = 'gameEnd')
SELECT "user" AS user_id, count(*) AS finished,
       count(*) FILTER (WHERE action.gameStatus = 'WIN') AS wins,
       count(*) FILTER (WHERE action.gameStatus = 'WIN') / count(*) AS win_rate
FROM e GROUP BY 1
