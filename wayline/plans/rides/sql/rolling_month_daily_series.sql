-- uses: plans.rides/live_trips
WITH days AS (
    SELECT unnest(generate_series(DATE '2022-01-01', DATE '2022-12-31', INTERVAL 1 DAY)) AS day
), counts AS (
    SELECT day, departure_country, count(pk_trip_id) AS n
    FROM days LEFT JOIN live_trips ON created_at_date BETWEEN day - INTERVAL 1 MONTH AND day
    GROUP BY ALL
)
SELECT day::DATE AS as_of, sum(n)::BIGINT AS num_trips,
       first(departure_country ORDER BY n DESC, departure_country) AS top_country, max(n) AS top_publications
FROM counts
GROUP BY day
