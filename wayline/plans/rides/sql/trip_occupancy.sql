-- uses: plans.rides/live_trips
-- uses: plans.rides/distinct_bookings
WITH loads AS (
    SELECT s.fk_trip_id, pk_step_id, coalesce(sum(number_of_seats), 0) AS load
    FROM trip_steps s LEFT JOIN distinct_bookings ON fk_step_id = pk_step_id AND number_of_seats >= 1
    GROUP BY ALL
)
SELECT pk_trip_id, number_of_seats AS seats_offered, count(*) AS num_steps, max(load)::BIGINT AS peak_load,
       greatest(number_of_seats - max(load), 0)::BIGINT AS free_seats,
       CASE WHEN number_of_seats >= 1 THEN sum(load) / (number_of_seats::HUGEINT * count(*)) END AS load_factor
FROM live_trips JOIN loads ON fk_trip_id = pk_trip_id
GROUP BY pk_trip_id, number_of_seats
