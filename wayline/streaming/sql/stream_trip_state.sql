SELECT pk_trip_id, last_updated_at_date, departure_date, price_per_seat, number_of_seats, deleted_at_date IS NOT NULL AS is_deleted,
       count(deleted_at_date) OVER trip > 0 AS ever_deleted, count(DISTINCT last_updated_at_date) OVER trip AS num_versions,
       min(price_per_seat) OVER trip AS lowest_price
FROM trip_feed
WHERE pk_trip_id IS NOT NULL AND last_updated_at_date IS NOT NULL
WINDOW trip AS (PARTITION BY pk_trip_id)
QUALIFY row_number() OVER (PARTITION BY pk_trip_id ORDER BY last_updated_at_date DESC, feed_id DESC) = 1
