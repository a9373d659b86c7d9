WITH g AS (SELECT DISTINCT * FROM game_actions WHERE game IS NOT NULL AND action IS NOT NULL),
s AS (SELECT game, "user" AS u, NOT bool_or(coalesce(action.actionType = 'gameEnd', false)) AS is_open
      FROM g GROUP BY 1, 2)
SELECT u AS user_id, count(*) FILTER (WHERE is_open) AS open_games, count(*) AS games
FROM s WHERE u IS NOT NULL GROUP BY 1 HAVING count(*) FILTER (WHERE is_open) > 0
