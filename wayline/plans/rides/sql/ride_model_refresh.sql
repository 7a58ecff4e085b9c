-- uses: plans.rides/valid_user_versions
-- uses: plans.rides/valid_trip_versions
WITH known_users AS (
    SELECT pk_user_id FROM ride_users UNION SELECT pk_user_id FROM valid_user_versions
), driven_versions AS (
    SELECT * FROM valid_trip_versions WHERE fk_driver_id IN (FROM known_users)
), known_trips AS (
    SELECT pk_trip_id FROM trips UNION SELECT pk_trip_id FROM driven_versions
), versions AS (
    SELECT 'user_feed' AS feed_name, feed_id, pk_user_id AS row_id, v.last_updated_at_date, s.last_updated_at_date AS stored
    FROM valid_user_versions v LEFT JOIN ride_users s USING (pk_user_id)
    UNION ALL
    SELECT 'trip_feed', feed_id, pk_trip_id, v.last_updated_at_date, s.last_updated_at_date
    FROM driven_versions v LEFT JOIN trips s USING (pk_trip_id)
), complete AS (
    SELECT feed_id, max(feed_id) OVER (PARTITION BY pk_booking_id) AS last_feed_id FROM booking_feed WHERE COLUMNS(*) IS NOT NULL
)
SELECT feed_name, feed_id, row_id,
       CASE WHEN row_number() OVER (PARTITION BY feed_name, row_id ORDER BY last_updated_at_date DESC, feed_id DESC) > 1
            THEN 'superseded'
            WHEN stored IS NULL THEN 'inserted'
            WHEN last_updated_at_date > stored THEN 'updated'
            ELSE 'stale' END AS outcome
FROM versions
UNION ALL
SELECT 'user_feed', feed_id, pk_user_id, 'invalid' FROM user_feed ANTI JOIN valid_user_versions USING (feed_id)
UNION ALL
SELECT 'trip_feed', feed_id, pk_trip_id, 'invalid' FROM trip_feed ANTI JOIN valid_trip_versions USING (feed_id)
UNION ALL
SELECT 'trip_feed', feed_id, pk_trip_id, 'unknown_driver' FROM valid_trip_versions ANTI JOIN driven_versions USING (feed_id)
UNION ALL
SELECT 'booking_feed', feed_id, pk_booking_id,
       CASE WHEN last_feed_id IS NULL THEN 'missing_value'
            WHEN pk_booking_id IN (SELECT pk_booking_id FROM bookings) THEN 'already_stored'
            WHEN feed_id < last_feed_id THEN 'superseded'
            WHEN f.fk_trip_id NOT IN (FROM known_trips) THEN 'unknown_trip'
            WHEN pk_step_id IS NULL THEN 'unknown_step'
            WHEN fk_passenger_id NOT IN (FROM known_users) THEN 'unknown_passenger'
            WHEN s.fk_trip_id <> f.fk_trip_id THEN 'wrong_trip'
            WHEN number_of_seats < 1 THEN 'bad_seats'
            WHEN total_price <> price_per_seat::HUGEINT * number_of_seats THEN 'wrong_total'
            ELSE 'appended' END
FROM booking_feed f LEFT JOIN complete USING (feed_id) LEFT JOIN trip_steps s ON pk_step_id = fk_step_id
