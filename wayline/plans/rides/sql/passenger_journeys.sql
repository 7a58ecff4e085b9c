-- uses: plans.rides/distinct_bookings
WITH counted AS (
    SELECT b.*, sum(number_of_seats) OVER (PARTITION BY fk_step_id, fk_passenger_id) AS seats_on_step
    FROM distinct_bookings b JOIN trip_steps s ON pk_step_id = fk_step_id AND s.fk_trip_id = b.fk_trip_id
), step_counts AS (
    SELECT fk_trip_id, count(*) AS trip_step_count FROM trip_steps GROUP BY ALL
)
SELECT fk_trip_id, fk_passenger_id, count(*) AS num_bookings, count(DISTINCT fk_step_id) AS steps_booked, trip_step_count,
       steps_booked = trip_step_count AS whole_way, max(seats_on_step)::BIGINT AS party_size, sum(total_price)::BIGINT AS amount_paid
FROM counted JOIN step_counts USING (fk_trip_id)
GROUP BY fk_trip_id, fk_passenger_id, trip_step_count
