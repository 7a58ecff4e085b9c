-- uses: plans.rides/live_trips
SELECT out.pk_trip_id, out.fk_driver_id, back.pk_trip_id AS return_trip_id,
       (back.departure_date - out.departure_date)::INTEGER AS stay_days
FROM live_trips out
LEFT JOIN live_trips back
       ON back.fk_driver_id = out.fk_driver_id
      AND back.departure_country = out.arrival_country AND back.departure_display_name = out.arrival_display_name
      AND back.arrival_country = out.departure_country AND back.arrival_display_name = out.departure_display_name
      AND back.departure_date - out.departure_date BETWEEN 1 AND 30
WHERE out.return_trip
QUALIFY row_number() OVER (PARTITION BY out.pk_trip_id ORDER BY back.departure_date, back.pk_trip_id) = 1
