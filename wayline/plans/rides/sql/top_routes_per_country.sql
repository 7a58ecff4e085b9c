-- uses: plans.rides/live_trips
WITH offers AS (
    SELECT *, (SELECT count(DISTINCT fk_passenger_id) FROM bookings WHERE fk_trip_id = pk_trip_id) AS riders FROM live_trips
), routes AS (
    SELECT departure_country, departure_display_name, arrival_country, arrival_display_name,
           count(*) AS num_trips, avg(price_per_seat) AS avg_price, sum(riders)::BIGINT AS num_riders
    FROM offers
    GROUP BY ALL
)
SELECT departure_country,
       (row_number() OVER (PARTITION BY departure_country
                           ORDER BY num_trips DESC, departure_display_name, arrival_country, arrival_display_name))::INTEGER AS route_rank,
       * EXCLUDE (departure_country)
FROM routes
QUALIFY route_rank <= 5
