WITH g AS (SELECT DISTINCT * FROM game_actions
           WHERE game IS NOT NULL AND "user" IS NOT NULL AND action IS NOT NULL
             AND action.actionType IN ('gameStart', 'gameEnd')),
c AS (SELECT seq, "user" AS user_id, game AS game_id, action.actionType AS t,
             sum(CASE WHEN action.actionType = 'gameStart' THEN 1 ELSE -1 END)
               OVER (PARTITION BY "user" ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open_games
      FROM g)
SELECT seq, user_id, game_id, CAST(open_games AS BIGINT) AS open_games FROM c
WHERE t = 'gameStart' AND open_games > 1
