WITH users_checked AS (
    SELECT count(*) OVER (PARTITION BY pk_user_id) > 1 AS unique_key,
           last_updated_at_date < created_at_date AS time_order,
           least(*COLUMNS('_preference_level$')) < 1 OR greatest(*COLUMNS('_preference_level$')) > 3
               OR vaccinal_pass_preference_level > 2 AS level_domain
    FROM ride_users
), trips_checked AS (
    SELECT count(*) OVER (PARTITION BY pk_trip_id) > 1 AS unique_key,
           last_updated_at_date < created_at_date AS time_order,
           fk_driver_id NOT IN (SELECT pk_user_id FROM ride_users) AS driver_exists,
           pk_trip_id NOT IN (SELECT fk_trip_id FROM trip_steps) AS has_step
    FROM trips
), steps_checked AS (
    SELECT count(*) OVER (PARTITION BY pk_step_id) > 1 AS unique_key,
           fk_trip_id NOT IN (SELECT pk_trip_id FROM trips) AS trip_exists
    FROM trip_steps
), bookings_checked AS (
    SELECT count(*) OVER (PARTITION BY pk_booking_id) > 1 AS unique_key,
           b.fk_trip_id NOT IN (SELECT pk_trip_id FROM trips) AS trip_exists,
           pk_step_id IS NULL AS step_exists,
           fk_passenger_id NOT IN (SELECT pk_user_id FROM ride_users) AS passenger_exists,
           s.fk_trip_id <> b.fk_trip_id AS step_in_trip,
           b.total_price <> price_per_seat::HUGEINT * number_of_seats AS total_price
    FROM bookings b LEFT JOIN trip_steps s ON pk_step_id = fk_step_id
), counts AS (
    SELECT 'ride_users' AS table_name, count(*) AS checked_rows, count(nullif(COLUMNS(*), false)) FROM users_checked
    UNION ALL BY NAME
    SELECT 'trips' AS table_name, count(*) AS checked_rows, count(nullif(COLUMNS(*), false)) FROM trips_checked
    UNION ALL BY NAME
    SELECT 'trip_steps' AS table_name, count(*) AS checked_rows, count(nullif(COLUMNS(*), false)) FROM steps_checked
    UNION ALL BY NAME
    SELECT 'bookings' AS table_name, count(*) AS checked_rows, count(nullif(COLUMNS(*), false)) FROM bookings_checked
)
SELECT table_name, rule, checked_rows, failing_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, checked_rows)) INTO NAME rule VALUE failing_rows)
