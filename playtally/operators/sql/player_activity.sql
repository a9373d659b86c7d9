WITH u AS (
  SELECT "user" AS u, action.actionType AS t, action.gameStatus AS s, action.points AS p,
         action.actionNumber AS an
  FROM game_actions
  WHERE game IS NOT NULL AND "user" IS NOT NULL
    AND (action.actionType = 'gameStart'
         OR (action.actionType = 'gameEnd' AND action.gameStatus IS NOT NULL
             AND action.points IS NOT NULL AND action.actionNumber IS NOT NULL))
)
SELECT u AS user_id,
       count(*) FILTER (WHERE t = 'gameStart') AS games_played,
       count(*) FILTER (WHERE t = 'gameEnd' AND s = 'WON') AS games_won,
       count(*) FILTER (WHERE t = 'gameEnd' AND s <> 'WON') AS games_lost,
       CAST(coalesce(max(p) FILTER (WHERE t = 'gameEnd'), 0) AS INT) AS highest_score,
       CAST(greatest(coalesce(max(an) FILTER (WHERE t = 'gameEnd'), 0), 0) AS INT) AS longest_game
FROM u GROUP BY u
