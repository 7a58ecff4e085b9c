WITH published (table_name, partition_date, deleted_at_date, key) AS (
    SELECT 'ride_users', created_at_date::DATE, deleted_at_date, pk_user_id FROM ride_users
    UNION ALL SELECT 'trips', departure_date, deleted_at_date, pk_trip_id FROM trips
    UNION ALL SELECT 'trip_steps', NULL, NULL, pk_step_id FROM trip_steps
    UNION ALL SELECT DISTINCT 'bookings', NULL, NULL, pk_booking_id FROM bookings
)
SELECT table_name, partition_date, count(*) AS num_rows, count(deleted_at_date) AS num_deleted, min(key) AS min_key, max(key) AS max_key
FROM published
GROUP BY ALL
