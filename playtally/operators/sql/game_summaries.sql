WITH g AS (SELECT DISTINCT * FROM game_actions WHERE game IS NOT NULL AND action IS NOT NULL),
e AS (SELECT game, action.points AS p, action.gameStatus AS s,
             row_number() OVER (PARTITION BY game ORDER BY action.actionNumber DESC NULLS LAST, seq DESC) AS rn
      FROM g WHERE action.actionType = 'gameEnd'),
a AS (SELECT game, min("user") AS user_id, count(*) AS actions,
             count(*) FILTER (WHERE action.actionType = 'Move') AS moves,
             count(*) FILTER (WHERE action.actionType = 'specialMove') AS specials,
             bool_or(coalesce(action.actionType = 'gameStart', false)) AS started,
             bool_or(coalesce(action.actionType = 'gameEnd', false)) AS finished,
             max(action.actionNumber) AS last_action
      FROM g GROUP BY game)
SELECT a.game AS game_id, user_id, actions, moves, specials, started, finished,
       e.p AS final_points, e.s AS end_status, last_action
FROM a LEFT JOIN e ON e.game = a.game AND e.rn = 1
