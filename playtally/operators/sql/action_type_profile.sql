SELECT action.actionType AS action_type, count(*) AS rows, count(DISTINCT game) AS games,
       count(action.pointsAdded) AS with_points_added,
       count(*) / (SELECT count(*) FROM game_actions) AS share
FROM game_actions GROUP BY 1
