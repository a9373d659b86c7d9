WITH g AS (SELECT DISTINCT * FROM game_actions
           WHERE game IS NOT NULL AND action IS NOT NULL AND action.actionNumber IS NOT NULL),
r AS (
  SELECT seq, game, action.actionType AS t, action.actionNumber AS an, action.pointsAdded AS pa,
         action.points AS p, action.location.x AS x, action.location.y AS y, action.move AS mv,
         action.gameStatus AS st,
         sum(CASE WHEN action.actionType IN ('gameStart', 'gameEnd') THEN 0
                  ELSE coalesce(action.pointsAdded, 0) END)
           OVER (PARTITION BY game ORDER BY action.actionNumber, seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         CASE WHEN action.actionType = 'specialMove' AND action.move IS NOT NULL THEN
           row_number() OVER (PARTITION BY game, action.actionType = 'specialMove' AND action.move IS NOT NULL, action.move
                              ORDER BY action.actionNumber, seq) END AS nth_special
  FROM g),
flags AS (
  SELECT seq, game, an, 'start_number' AS rule FROM r WHERE t = 'gameStart' AND an <> 1
  UNION ALL SELECT seq, game, an, 'cell_range' FROM r
    WHERE t = 'Move' AND ((x IS NOT NULL AND (x < 1 OR x > 20)) OR (y IS NOT NULL AND (y < 1 OR y > 20)))
  UNION ALL SELECT seq, game, an, 'delta_range' FROM r
    WHERE t IN ('Move', 'specialMove') AND pa IS NOT NULL AND (pa < -20 OR pa > 20)
  UNION ALL SELECT seq, game, an, 'repeated_special' FROM r WHERE nth_special > 1
  UNION ALL SELECT seq, game, an, 'early_end' FROM r WHERE t = 'gameEnd' AND an < 9
  UNION ALL SELECT seq, game, an, 'points_mismatch' FROM r
    WHERE coalesce(t <> 'gameStart', true) AND p IS NOT NULL AND p <> running
  UNION ALL SELECT seq, game, an, 'status_mismatch' FROM r
    WHERE t = 'gameEnd' AND p IS NOT NULL
      AND st IS DISTINCT FROM (CASE WHEN abs(CAST(p AS BIGINT)) > 40 THEN 'WIN' ELSE 'LOSS' END)
)
SELECT seq, rule, game AS game_id, an AS action_number FROM flags
