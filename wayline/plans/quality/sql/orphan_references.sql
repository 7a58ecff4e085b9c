SELECT 'trip_driver' AS relation, pk_trip_id AS child_id, fk_driver_id AS missing_id
FROM trips ANTI JOIN ride_users ON pk_user_id = fk_driver_id
UNION SELECT 'step_trip', pk_step_id, fk_trip_id FROM trip_steps ANTI JOIN trips ON pk_trip_id = fk_trip_id
UNION SELECT 'booking_trip', pk_booking_id, fk_trip_id FROM bookings ANTI JOIN trips ON pk_trip_id = fk_trip_id
UNION SELECT 'booking_step', pk_booking_id, fk_step_id FROM bookings ANTI JOIN trip_steps ON pk_step_id = fk_step_id
UNION SELECT 'booking_passenger', pk_booking_id, fk_passenger_id FROM bookings ANTI JOIN ride_users ON pk_user_id = fk_passenger_id
