WITH g AS (SELECT DISTINCT * FROM game_actions
           WHERE game IS NOT NULL AND action.actionNumber IS NOT NULL),
m AS (SELECT seq, game AS game_id, action.actionNumber AS action_number,
             max(action.actionNumber) OVER (PARTITION BY game ORDER BY seq
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier
      FROM g)
SELECT * FROM m WHERE max_earlier > action_number
