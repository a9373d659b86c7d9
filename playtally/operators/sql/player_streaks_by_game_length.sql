WITH e AS (SELECT DISTINCT seq, "user" AS user_id, action.actionNumber < 9 AS ended_early,
                  coalesce(action.gameStatus = 'WIN', false) AS win
           FROM game_actions WHERE game IS NOT NULL AND "user" IS NOT NULL AND action.actionNumber IS NOT NULL
             AND action.actionType = 'gameEnd'),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ended_early ORDER BY seq)
              - row_number() OVER (PARTITION BY user_id, ended_early, win ORDER BY seq) AS streak FROM e),
s AS (SELECT user_id, ended_early, count(*) AS ends, CASE WHEN win THEN count(*) ELSE 0 END AS wins
      FROM n GROUP BY user_id, ended_early, win, streak)
SELECT user_id, ended_early, CAST(sum(ends) AS BIGINT) AS finished, max(wins) AS longest_streak
FROM s GROUP BY user_id, ended_early
