WITH keyed (table_name, key_value, content) AS (
    SELECT 'transit_lines', pk_line_id, to_json(t) FROM transit_lines t
    UNION ALL SELECT 'ride_users', pk_user_id::VARCHAR, to_json(t) FROM ride_users t
    UNION ALL SELECT 'trips', pk_trip_id::VARCHAR, to_json(t) FROM trips t
    UNION ALL SELECT 'trip_steps', pk_step_id::VARCHAR, to_json(t) FROM trip_steps t
    UNION ALL SELECT 'bookings', pk_booking_id::VARCHAR, to_json(t) FROM bookings t
)
SELECT table_name, key_value, count(*) AS num_rows, count(DISTINCT content) AS num_versions
FROM keyed
GROUP BY ALL
HAVING count(*) > 1
