SELECT feed_id, pk_user_id, coalesce(COLUMNS('_confirmed$'), false), coalesce(COLUMNS('_preference_level$'), 2),
       (8 - list_count(list_value(*COLUMNS('_(confirmed|preference_level)$'))))::INTEGER AS num_defaulted
FROM user_feed
