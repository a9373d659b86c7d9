WITH board AS (
  SELECT x, y FROM range(1, 21) t(x), range(1, 21) u(y)
), played AS (
  SELECT DISTINCT action.location.x AS x, action.location.y AS y FROM game_actions
  WHERE game IS NOT NULL AND action.actionType = 'Move'
)
SELECT CAST(b.x AS INT) AS x, CAST(b.y AS INT) AS y FROM board b
WHERE NOT EXISTS (SELECT 1 FROM played p WHERE p.x = b.x AND p.y = b.y)
