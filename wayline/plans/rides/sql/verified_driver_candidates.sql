SELECT pk_user_id, email, u.created_at_date, count(pk_trip_id) AS num_trips, num_trips > 0 AS is_driver
FROM ride_users u LEFT JOIN trips ON fk_driver_id = pk_user_id
WHERE u.deleted_at_date IS NULL AND phone_confirmed AND email_confirmed AND identity_document_confirmed
GROUP BY pk_user_id, email, u.created_at_date
