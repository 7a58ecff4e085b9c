-- uses: plans.rides/live_trips
-- uses: plans.rides/distinct_bookings
WITH supply AS (
    SELECT departure_country, count(*) AS num_trips, count(DISTINCT fk_driver_id) AS num_drivers,
           count(*) FILTER (arrival_country <> departure_country) AS cross_border_trips,
           sum(number_of_seats)::BIGINT AS seats_offered, avg(price_per_seat) AS avg_price
    FROM live_trips
    GROUP BY ALL
), demand AS (
    SELECT departure_country, count(DISTINCT fk_trip_id) AS booked_trips, count(pk_booking_id) AS num_bookings,
           coalesce(sum(total_price), 0)::BIGINT AS revenue
    FROM live_trips LEFT JOIN distinct_bookings ON fk_trip_id = pk_trip_id
    GROUP BY ALL
)
SELECT * FROM supply JOIN demand USING (departure_country)
