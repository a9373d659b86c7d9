WITH g AS (SELECT DISTINCT * FROM game_actions
           WHERE game IS NOT NULL AND action IS NOT NULL AND action.actionType IN ('Move', 'specialMove'))
SELECT action.pointsAdded AS points_added,
       count(*) FILTER (WHERE action.actionType = 'Move') AS moves,
       count(*) FILTER (WHERE action.actionType = 'specialMove') AS specials
FROM g GROUP BY 1
