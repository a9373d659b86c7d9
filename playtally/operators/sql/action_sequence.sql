WITH g AS (SELECT DISTINCT * FROM game_actions
           WHERE game IS NOT NULL AND action IS NOT NULL AND action.actionNumber IS NOT NULL)
SELECT seq, game AS game_id, action.actionNumber AS action_number,
       row_number() OVER w AS ordinal,
       CAST(action.actionNumber AS BIGINT) - coalesce(lag(action.actionNumber) OVER w, 0) - 1 AS skipped
FROM g WINDOW w AS (PARTITION BY game ORDER BY action.actionNumber, seq)
