WITH g AS (SELECT DISTINCT * FROM game_actions
           WHERE game IS NOT NULL AND action IS NOT NULL AND action.actionNumber IS NOT NULL)
SELECT seq, game AS game_id, action.actionNumber AS action_number,
       CAST(sum(CASE WHEN action.actionType IN ('gameStart', 'gameEnd') THEN 0
                     ELSE coalesce(action.pointsAdded, 0) END)
            OVER (PARTITION BY game ORDER BY action.actionNumber, seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_points
FROM g
