SELECT pk_trip_id, fk_driver_id, departure_country, departure_date, first_name, last_name,
       CASE WHEN birthdate <= departure_date
            THEN year(departure_date) - year(birthdate) - (strftime(departure_date, '%m%d') < strftime(birthdate, '%m%d'))::INTEGER
       END::INTEGER AS driver_age,
       phone_confirmed AND email_confirmed AND identity_document_confirmed AS driver_verified,
       t.deleted_at_date IS NOT NULL AS trip_deleted, u.deleted_at_date IS NOT NULL AS driver_deleted
FROM trips t JOIN ride_users u ON pk_user_id = fk_driver_id
