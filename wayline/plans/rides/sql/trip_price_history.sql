WITH observations AS (
    SELECT pk_trip_id, last_updated_at_date AS valid_from, price_per_seat
    FROM (SELECT * FROM trips UNION ALL BY NAME SELECT * FROM trip_feed)
    WHERE pk_trip_id IS NOT NULL AND last_updated_at_date IS NOT NULL AND price_per_seat IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pk_trip_id, last_updated_at_date ORDER BY feed_id DESC NULLS FIRST) = 1
), changes AS (
    SELECT * FROM observations
    QUALIFY price_per_seat IS DISTINCT FROM lag(price_per_seat) OVER (PARTITION BY pk_trip_id ORDER BY valid_from)
)
SELECT pk_trip_id, valid_from, lead(valid_from) OVER history AS valid_to, price_per_seat,
       lag(price_per_seat) OVER history AS previous_price
FROM changes
WINDOW history AS (PARTITION BY pk_trip_id ORDER BY valid_from)
