WITH e AS (SELECT DISTINCT seq, "user" AS user_id, action.gameStatus AS s FROM game_actions
           WHERE game IS NOT NULL AND "user" IS NOT NULL AND action.actionType = 'gameEnd'),
i AS (SELECT *, coalesce(s = 'WIN', false) AS win,
             sum(CASE WHEN coalesce(s = 'WIN', false) THEN 0 ELSE 1 END)
               OVER (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
      FROM e),
g AS (SELECT user_id, island, count(*) FILTER (WHERE win) AS wins, count(*) AS ends FROM i GROUP BY 1, 2)
SELECT user_id, CAST(sum(ends) AS BIGINT) AS finished, max(wins) AS longest_win_streak,
       arg_max(wins, island) AS current_win_streak
FROM g GROUP BY user_id
