WITH g AS (
  SELECT game, min(seq) FILTER (WHERE action.actionType = 'gameStart') AS s,
         min(seq) FILTER (WHERE action.actionType = 'gameEnd') AS e
  FROM game_actions WHERE game IS NOT NULL GROUP BY game),
o AS (SELECT s, e FROM g WHERE s IS NOT NULL AND (e IS NULL OR e >= s)),
stretches AS (SELECT DISTINCT seq // 10000 AS stretch FROM game_actions),
-- The number of open games only rises at a start, so its peak lies there or at a stretch's first position.
places AS (SELECT stretch, stretch * 10000 AS p FROM stretches UNION SELECT s // 10000, s FROM o),
starts AS (SELECT s, row_number() OVER (ORDER BY s) AS n FROM o),
ends AS (SELECT e, row_number() OVER (ORDER BY e) AS n FROM o WHERE e IS NOT NULL),
ends_of AS (SELECT stretch, p FROM places UNION ALL SELECT stretch, stretch * 10000 + 9999 FROM stretches),
counts AS (SELECT x.stretch, x.p, coalesce(starts.n, 0) - coalesce(ends.n, 0) AS opened
           FROM ends_of AS x ASOF LEFT JOIN starts ON starts.s <= x.p ASOF LEFT JOIN ends ON ends.e <= x.p)
SELECT stretch, (SELECT count(*) FROM o WHERE s // 10000 = stretch) AS opened,
       (SELECT count(*) FROM o WHERE e // 10000 = stretch) AS closed,
       max(opened) FILTER (WHERE p = stretch * 10000 + 9999) AS open_at_end,
       max(opened) AS peak, max(opened) > 10000 AS over_limit
FROM counts GROUP BY stretch
