WITH complete AS (
    SELECT feed_id, max(feed_id) OVER (PARTITION BY pk_booking_id) AS last_feed_id FROM booking_feed WHERE COLUMNS(*) IS NOT NULL
)
SELECT feed_id, pk_booking_id,
       CASE WHEN last_feed_id IS NULL THEN 'missing_value'
            WHEN pk_booking_id IN (SELECT pk_booking_id FROM bookings) THEN 'already_stored'
            WHEN feed_id < last_feed_id THEN 'superseded'
            WHEN f.fk_trip_id NOT IN (SELECT pk_trip_id FROM trips) THEN 'unknown_trip'
            WHEN pk_step_id IS NULL THEN 'unknown_step'
            WHEN fk_passenger_id NOT IN (SELECT pk_user_id FROM ride_users) THEN 'unknown_passenger'
            WHEN s.fk_trip_id <> f.fk_trip_id THEN 'wrong_trip'
            WHEN number_of_seats < 1 THEN 'bad_seats'
            WHEN total_price <> price_per_seat::HUGEINT * number_of_seats THEN 'wrong_total'
            ELSE 'appended' END AS outcome
FROM booking_feed f LEFT JOIN complete USING (feed_id) LEFT JOIN trip_steps s ON pk_step_id = fk_step_id
