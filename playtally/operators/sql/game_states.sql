WITH g AS (SELECT DISTINCT * FROM game_actions WHERE game IS NOT NULL AND action IS NOT NULL)
SELECT game AS game_id, "user" AS user_id,
       CAST(sum(CASE WHEN action.actionType IN ('gameStart', 'gameEnd') THEN 0
                     ELSE coalesce(action.pointsAdded, 0) END) AS BIGINT) AS points,
       max(action.actionNumber) AS last_action,
       count(*) FILTER (WHERE action.actionType = 'specialMove') AS specials_used,
       NOT bool_or(coalesce(action.actionType = 'gameEnd', false)) AS is_open
FROM g GROUP BY 1, 2
