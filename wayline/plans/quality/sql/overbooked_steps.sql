-- uses: plans.rides/distinct_bookings
SELECT pk_step_id, s.fk_trip_id, count(*) AS num_bookings, sum(b.number_of_seats)::BIGINT AS seats_booked,
       t.number_of_seats AS seats_offered
FROM distinct_bookings b JOIN trip_steps s ON pk_step_id = fk_step_id JOIN trips t ON pk_trip_id = s.fk_trip_id
GROUP BY ALL
HAVING seats_booked > seats_offered
