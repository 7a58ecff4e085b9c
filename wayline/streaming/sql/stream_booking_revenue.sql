-- uses: plans.rides/live_trips
WITH latest AS (
    SELECT * FROM booking_feed
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pk_booking_id ORDER BY feed_id DESC) = 1
)
SELECT departure_country, departure_date, count(*) AS num_bookings, sum(b.number_of_seats)::BIGINT AS seats_booked,
       sum(total_price)::BIGINT AS revenue
FROM latest b JOIN live_trips ON pk_trip_id = fk_trip_id
GROUP BY ALL
