-- One row per live trip and passenger other than its driver.
SELECT DISTINCT fk_trip_id, fk_passenger_id AS passenger, fk_driver_id AS driver
FROM bookings JOIN trips ON pk_trip_id = fk_trip_id
WHERE deleted_at_date IS NULL AND fk_passenger_id <> fk_driver_id
