-- uses: plans.rides/distinct_bookings
SELECT pk_booking_id, b.fk_trip_id, fk_step_id, fk_passenger_id, fk_driver_id, departure_country, arrival_country, departure_date,
       last_name AS passenger_last_name, s.price_per_seat AS step_price, b.number_of_seats, total_price,
       s.fk_trip_id = b.fk_trip_id AS step_in_trip, t.deleted_at_date IS NOT NULL AS trip_deleted
FROM distinct_bookings b
JOIN trip_steps s ON pk_step_id = fk_step_id
JOIN trips t ON pk_trip_id = b.fk_trip_id
JOIN ride_users ON pk_user_id = fk_passenger_id
