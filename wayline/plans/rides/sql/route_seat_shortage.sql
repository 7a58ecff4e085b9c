-- uses: plans.rides/booking_seat_admission
SELECT departure_country, departure_display_name, arrival_country, arrival_display_name,
       sum(a.number_of_seats)::BIGINT AS seats_requested,
       (sum(a.number_of_seats) FILTER (NOT admitted))::BIGINT AS seats_refused,
       count(DISTINCT pk_trip_id) FILTER (NOT admitted) AS trips_short
FROM booking_seat_admission a JOIN trip_steps ON pk_step_id = fk_step_id JOIN trips ON pk_trip_id = fk_trip_id
GROUP BY ALL
HAVING trips_short > 0
