WITH g AS (SELECT DISTINCT * FROM game_actions WHERE game IS NOT NULL AND action IS NOT NULL),
c AS (SELECT game AS game_id,
  count(*) FILTER (WHERE action.actionType = 'specialMove' AND action.move = 'Shuffle') AS shuffle,
  count(*) FILTER (WHERE action.actionType = 'specialMove' AND action.move = 'Clear') AS clear,
  count(*) FILTER (WHERE action.actionType = 'specialMove' AND action.move = 'Invert') AS invert,
  count(*) FILTER (WHERE action.actionType = 'specialMove' AND action.move = 'Rotate') AS rotate,
  count(*) FILTER (WHERE action.actionType = 'specialMove'
                   AND (action.move IS NULL OR action.move NOT IN ('Shuffle', 'Clear', 'Invert', 'Rotate'))) AS other_moves
  FROM g GROUP BY 1)
SELECT *, shuffle >= 1 AND clear >= 1 AND invert >= 1 AND rotate >= 1 AS exhausted FROM c
