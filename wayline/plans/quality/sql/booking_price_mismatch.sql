SELECT DISTINCT pk_booking_id, fk_step_id, total_price,
       try_cast(price_per_seat::HUGEINT * number_of_seats AS BIGINT) AS expected_price,
       try_cast(total_price::HUGEINT - expected_price AS BIGINT) AS difference
FROM bookings JOIN trip_steps ON pk_step_id = fk_step_id
WHERE total_price <> price_per_seat::HUGEINT * number_of_seats
