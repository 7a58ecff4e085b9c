SELECT pk_trip_id, fk_driver_id, departure_date, deleted_at_date IS NOT NULL AS is_deleted
FROM trips ANTI JOIN trip_steps ON fk_trip_id = pk_trip_id
