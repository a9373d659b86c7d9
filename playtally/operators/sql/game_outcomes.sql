WITH e AS (SELECT DISTINCT * FROM game_actions WHERE game IS NOT NULL AND action.actionType = 'gameEnd'),
o AS (SELECT seq, game AS game_id, "user" AS user_id, action.points AS points,
             action.gameStatus AS recorded,
             CASE WHEN action.points IS NULL THEN NULL
                  WHEN abs(CAST(action.points AS BIGINT)) > 40 THEN 'WIN' ELSE 'LOSS' END AS outcome
      FROM e)
SELECT *, recorded = outcome AS agrees FROM o
