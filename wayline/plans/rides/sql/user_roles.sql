SELECT pk_user_id,
       (SELECT count(*) FROM trips WHERE fk_driver_id = pk_user_id) AS num_trips,
       (SELECT count(DISTINCT pk_booking_id) FROM bookings WHERE fk_passenger_id = pk_user_id) AS num_bookings,
       CASE WHEN pk_user_id IN (SELECT fk_driver_id FROM trips)
            THEN CASE WHEN pk_user_id IN (SELECT fk_passenger_id FROM bookings) THEN 'both' ELSE 'driver' END
            ELSE CASE WHEN pk_user_id IN (SELECT fk_passenger_id FROM bookings) THEN 'passenger' ELSE 'neither' END
       END AS user_role
FROM ride_users
