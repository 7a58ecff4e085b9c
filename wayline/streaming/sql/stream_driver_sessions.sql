WITH gaps AS (
    SELECT *, epoch_us(created_at_date) - epoch_us(lag(created_at_date) OVER (PARTITION BY fk_driver_id ORDER BY created_at_date)) AS gap
    FROM trips
), sittings AS (
    SELECT *, count(*) FILTER (gap > 30 * 60 * 1000000::BIGINT) OVER (PARTITION BY fk_driver_id ORDER BY created_at_date) AS sitting
    FROM gaps
)
SELECT fk_driver_id, min(created_at_date) AS first_published, max(created_at_date) AS last_published, count(*) AS num_trips,
       sum(number_of_seats)::BIGINT AS seats_offered
FROM sittings
GROUP BY fk_driver_id, sitting
