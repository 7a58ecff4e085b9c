WITH deliveries (feed_name, id, updated_at, received_at) AS (
    SELECT 'user_feed', pk_user_id, last_updated_at_date, received_at FROM user_feed
    UNION ALL
    SELECT 'trip_feed', pk_trip_id, last_updated_at_date, received_at FROM trip_feed
), timed AS (
    SELECT *, row_number() OVER (PARTITION BY feed_name, id, updated_at ORDER BY received_at) = 1 AS is_new,
           floor((epoch_us(received_at) - epoch_us(updated_at)) / 60e6)::BIGINT AS minutes
    FROM deliveries WHERE id IS NOT NULL AND updated_at IS NOT NULL
)
SELECT feed_name, received_at::DATE AS received_date, count(*) FILTER (is_new) AS new_versions,
       count(*) FILTER (NOT is_new) AS resent_rows, count(*) FILTER (is_new AND minutes >= 1440) AS late_by_a_day,
       median(minutes) FILTER (is_new) AS median_lag_minutes, max(minutes) FILTER (is_new) AS max_lag_minutes
FROM timed
GROUP BY ALL
