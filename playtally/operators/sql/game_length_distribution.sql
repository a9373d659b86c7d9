WITH e AS (SELECT DISTINCT * FROM game_actions
           WHERE game IS NOT NULL AND action.actionType = 'gameEnd' AND action.actionNumber IS NOT NULL)
SELECT action.actionNumber AS action_number, count(*) AS games,
       count(*) FILTER (WHERE action.gameStatus = 'WIN') AS wins,
       count(*) FILTER (WHERE action.gameStatus = 'LOSS') AS losses,
       count(*) - count(*) FILTER (WHERE action.gameStatus = 'WIN')
                - count(*) FILTER (WHERE action.gameStatus = 'LOSS') AS other
FROM e GROUP BY 1
