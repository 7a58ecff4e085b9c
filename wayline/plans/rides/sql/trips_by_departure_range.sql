SELECT pk_trip_id, departure_country, departure_date,
       CASE WHEN regexp_full_match(departure_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN departure_date + departure_time::TIME END AS departure_ts,
       floor((epoch_us(departure_ts) - epoch_us(created_at_date)) / 60000000)::BIGINT AS lead_minutes
FROM trips
WHERE deleted_at_date IS NULL AND departure_date BETWEEN DATE '2022-12-01' AND DATE '2022-12-31'
