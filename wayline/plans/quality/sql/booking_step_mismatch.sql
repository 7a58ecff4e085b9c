SELECT DISTINCT pk_booking_id, fk_step_id, b.fk_trip_id AS booked_trip_id, s.fk_trip_id AS step_trip_id
FROM bookings b JOIN trip_steps s ON pk_step_id = fk_step_id
WHERE b.fk_trip_id <> s.fk_trip_id
