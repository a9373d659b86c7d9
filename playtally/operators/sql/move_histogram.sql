SELECT action.location.x AS x, action.location.y AS y, count(*) AS n
FROM game_actions
WHERE game IS NOT NULL AND action.actionType = 'Move'
  AND action.location.x IS NOT NULL AND action.location.y IS NOT NULL
GROUP BY 1, 2
