WITH g AS (SELECT DISTINCT * FROM game_actions
           WHERE game IS NOT NULL AND action IS NOT NULL AND action.actionType = 'specialMove')
SELECT action.move AS move, count(*) AS uses, count(DISTINCT game) AS games,
       avg(action.pointsAdded) AS mean_points_added
FROM g GROUP BY 1
