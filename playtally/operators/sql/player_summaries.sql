WITH v AS (
  SELECT "user" AS u, action.actionType AS t, action.pointsAdded AS pa FROM game_actions
  WHERE game IS NOT NULL AND "user" IS NOT NULL AND action.actionType IS NOT NULL
    AND (action.actionType IN ('gameStart', 'gameEnd') OR action.pointsAdded IS NOT NULL)
    AND (action.actionType <> 'gameEnd' OR action.gameStatus IS NOT NULL)
), a AS (
  SELECT u, count(*) FILTER (WHERE t = 'Move') AS regular,
         count(*) FILTER (WHERE t NOT IN ('Move', 'gameStart', 'gameEnd')) AS special,
         CAST(coalesce(sum(pa) FILTER (WHERE t NOT IN ('gameStart', 'gameEnd')), 0) AS BIGINT) AS score
  FROM v GROUP BY u
)
SELECT u AS user_id, regular + special AS moves, regular, special, score,
       CASE WHEN regular + special = 0 THEN NULL
            ELSE CAST(trunc(score / (regular + special)) AS BIGINT) END AS per_move
FROM a
