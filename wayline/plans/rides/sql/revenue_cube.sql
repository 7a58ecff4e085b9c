-- uses: plans.rides/live_trips
-- uses: plans.rides/distinct_bookings
SELECT departure_country, arrival_country, date_trunc('month', departure_date)::DATE AS departure_month,
       count(*) AS num_bookings, sum(b.number_of_seats)::BIGINT AS seats_booked, sum(total_price)::BIGINT AS revenue,
       count(DISTINCT fk_passenger_id) AS num_passengers
FROM distinct_bookings b JOIN live_trips ON pk_trip_id = fk_trip_id
GROUP BY CUBE (departure_country, arrival_country, departure_month)
HAVING count(*) > 0
