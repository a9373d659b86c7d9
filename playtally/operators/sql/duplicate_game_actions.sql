SELECT seq, count(*) AS copies FROM game_actions GROUP BY seq HAVING count(*) > 1
