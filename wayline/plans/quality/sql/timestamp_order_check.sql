WITH times (table_name, row_id, column_name, created_at_date, found_at) AS (
    SELECT 'ride_users', pk_user_id, 'last_updated_at_date', created_at_date, last_updated_at_date FROM ride_users
    UNION ALL SELECT 'ride_users', pk_user_id, 'deleted_at_date', created_at_date, deleted_at_date FROM ride_users
    UNION ALL SELECT 'trips', pk_trip_id, 'last_updated_at_date', created_at_date, last_updated_at_date FROM trips
    UNION ALL SELECT 'trips', pk_trip_id, 'deleted_at_date', created_at_date, deleted_at_date FROM trips
)
SELECT * FROM times WHERE found_at < created_at_date
