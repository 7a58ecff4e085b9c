-- uses: plans.rides/valid_trip_versions
WITH new_bookings AS (
    SELECT pk_booking_id, fk_trip_id, received_at AS booked_at
    FROM (SELECT * FROM booking_feed WHERE COLUMNS(*) IS NOT NULL) ANTI JOIN bookings USING (pk_booking_id)
    QUALIFY row_number() OVER (PARTITION BY pk_booking_id ORDER BY feed_id) = 1
), versions AS (
    SELECT *, row_number() OVER (PARTITION BY pk_trip_id ORDER BY last_updated_at_date DESC, feed_id DESC NULLS FIRST) AS place
    FROM (SELECT * FROM trips UNION ALL BY NAME SELECT * FROM valid_trip_versions)
)
SELECT pk_booking_id, fk_trip_id, booked_at,
       was.departure_date AS booked_departure, was.price_per_seat AS booked_price,
       now.departure_date AS current_departure, now.price_per_seat AS current_price,
       (was.departure_date - booked_at::DATE)::INT AS lead_days,
       CASE WHEN was.deleted_at_date IS NOT NULL AND now.deleted_at_date IS NOT NULL THEN 'already_withdrawn'
            WHEN now.deleted_at_date IS NOT NULL THEN 'withdrawn'
            WHEN was.departure_date <> now.departure_date THEN 'moved'
            WHEN was.price_per_seat <> now.price_per_seat THEN 'repriced'
            ELSE 'unchanged' END AS status
FROM new_bookings
JOIN versions was ON was.pk_trip_id = fk_trip_id AND coalesce(was.received_at <= booked_at, true)
JOIN versions now ON now.pk_trip_id = fk_trip_id AND now.place = 1
QUALIFY row_number() OVER (PARTITION BY pk_booking_id ORDER BY was.place) = 1
