WITH g AS (
  SELECT DISTINCT seq, game, action.actionNumber AS n, action.actionType AS t, "user" AS u,
         action.pointsAdded AS pa, action.points AS p, action.location.x AS x, action.location.y AS y,
         action.move AS mv
  FROM game_actions
  WHERE game IS NOT NULL AND action.actionNumber IS NOT NULL AND action.actionType IS NOT NULL),
c AS (
  SELECT * EXCLUDE (t, u),
         translate(regexp_replace(u, '^[\x09-\x0D\x20]+|[\x09-\x0D\x20]+$', '', 'g'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS u,
         CASE translate(regexp_replace(t, '^[\x09-\x0D\x20]+|[\x09-\x0D\x20]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           WHEN 'gamestart' THEN 'gameStart' WHEN 'move' THEN 'Move' WHEN 'gameend' THEN 'gameEnd'
           ELSE 'specialMove' END AS t
  FROM g),
o AS (SELECT *, row_number() OVER (PARTITION BY game ORDER BY n, seq) AS k,
             coalesce(u, min(u) OVER (PARTITION BY game)) AS who FROM c),
a AS (
  SELECT o.*, CASE WHEN o.t NOT IN ('Move', 'specialMove') THEN NULL
                   WHEN o.pa BETWEEN -20 AND 20 THEN o.pa
                   WHEN b.k IS NULL OR b.t = 'gameStart' THEN o.p
                   ELSE o.p - b.p END AS added
  FROM o LEFT JOIN o AS b ON b.game = o.game AND b.k = o.k - 1),
f AS (
  SELECT a.*, coalesce(a.p, coalesce(l.p, 0) + coalesce(
                (SELECT sum(s.added) FROM a AS s
                 WHERE s.game = a.game AND s.k <= a.k AND s.k > coalesce(l.k, 0)), 0)) AS total
  FROM a ASOF LEFT JOIN (SELECT game, k, p FROM a WHERE p IS NOT NULL) AS l
       ON l.game = a.game AND l.k <= a.k)
SELECT seq, game AS game_id, who AS user_id, t AS action_type, n AS action_number,
       CAST(added AS INTEGER) AS points_added, CAST(total AS BIGINT) AS points, x, y, mv AS special_move,
       CASE WHEN t = 'gameEnd' THEN CASE WHEN total > 40 OR total < -40 THEN 'WIN' ELSE 'LOSS' END END AS game_status
FROM f
