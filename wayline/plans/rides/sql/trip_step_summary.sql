SELECT pk_trip_id, count(pk_step_id) AS num_steps, num_steps = 1 AS is_direct, t.price_per_seat AS trip_price,
       sum(s.price_per_seat)::BIGINT AS steps_price, steps_price - trip_price AS price_gap
FROM trips t LEFT JOIN trip_steps s ON fk_trip_id = pk_trip_id
GROUP BY pk_trip_id, t.price_per_seat
