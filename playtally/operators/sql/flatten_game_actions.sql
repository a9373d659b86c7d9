SELECT seq, game AS game_id, "user" AS user_id, action.actionType AS action_type,
       action.actionNumber AS action_number, action.pointsAdded AS points_added,
       action.points AS points, action.location.x AS x, action.location.y AS y,
       action.move AS special_move, action.gameStatus AS game_status
FROM game_actions
