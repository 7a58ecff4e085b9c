WITH required AS (
    SELECT 'line_staging' AS table_name, count(*) AS total_rows,
           count(COLUMNS('^(uuid_line|pk_line_id|data_owner_code|line_planning_number|line_direction|source_system)$'))
    FROM line_staging
    UNION ALL BY NAME
    SELECT 'user_feed' AS table_name, count(*) AS total_rows,
           count(COLUMNS(* EXCLUDE (feed_id, received_at, gender, profile_picture, minibio, deleted_at_date)))
    FROM user_feed
    UNION ALL BY NAME
    SELECT 'trip_feed' AS table_name, count(*) AS total_rows,
           count(COLUMNS(* EXCLUDE (feed_id, received_at, additional_information, deleted_at_date)))
    FROM trip_feed
    UNION ALL BY NAME
    SELECT 'booking_feed' AS table_name, count(*) AS total_rows, count(COLUMNS(* EXCLUDE (feed_id, received_at)))
    FROM booking_feed
)
SELECT table_name, column_name, total_rows, total_rows - filled AS null_rows,
       regexp_matches(column_name, '_(confirmed|preference_level)$') AS has_default
FROM (UNPIVOT required ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME column_name VALUE filled)
