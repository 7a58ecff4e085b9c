-- uses: plans.rides/live_trips
-- uses: plans.rides/distinct_bookings
WITH deleted AS (
    SELECT pk_user_id, deleted_at_date::DATE AS deleted_on FROM ride_users WHERE deleted_at_date IS NOT NULL
), booked AS (
    SELECT * FROM distinct_bookings JOIN live_trips ON pk_trip_id = fk_trip_id
)
SELECT pk_user_id,
       (SELECT count(*) FROM live_trips WHERE fk_driver_id = pk_user_id AND departure_date > deleted_on) AS open_trips,
       (SELECT count(DISTINCT fk_passenger_id) FROM booked WHERE fk_driver_id = pk_user_id AND departure_date > deleted_on)
           AS stranded_passengers,
       (SELECT count(*) FROM booked WHERE fk_passenger_id = pk_user_id AND departure_date > deleted_on) AS open_bookings,
       (SELECT coalesce(sum(total_price), 0)::BIGINT FROM booked WHERE fk_passenger_id = pk_user_id AND departure_date > deleted_on)
           AS open_amount
FROM deleted
