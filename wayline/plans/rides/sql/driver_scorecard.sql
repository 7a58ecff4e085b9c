-- uses: plans.rides/live_trips
-- uses: plans.rides/distinct_bookings
WITH offers AS (
    SELECT fk_driver_id, count(*) AS num_trips, count(deleted_at_date) AS deleted_trips,
           median(price_per_seat::DOUBLE) FILTER (deleted_at_date IS NULL) AS median_price
    FROM trips
    GROUP BY ALL
), countries AS (
    SELECT fk_driver_id, departure_country AS main_country
    FROM live_trips
    GROUP BY fk_driver_id, departure_country
    QUALIFY row_number() OVER (PARTITION BY fk_driver_id ORDER BY count(*) DESC, departure_country) = 1
), passengers AS (
    SELECT fk_driver_id, fk_passenger_id, count(DISTINCT fk_trip_id) AS trips_taken, sum(total_price) AS paid
    FROM distinct_bookings JOIN live_trips ON pk_trip_id = fk_trip_id
    GROUP BY ALL
)
SELECT fk_driver_id, num_trips, deleted_trips, median_price, main_country, count(fk_passenger_id) AS num_passengers,
       count(*) FILTER (trips_taken >= 2) AS repeat_passengers, coalesce(sum(paid), 0)::BIGINT AS revenue
FROM offers LEFT JOIN countries USING (fk_driver_id) LEFT JOIN passengers USING (fk_driver_id)
GROUP BY ALL
