-- uses: plans.rides/live_trips
WITH counts AS (
    SELECT date_trunc('month', created_at_date)::DATE AS month, departure_country, count(*) AS n FROM live_trips GROUP BY ALL
)
SELECT c.month AS publication_month,
       (row_number() OVER (PARTITION BY c.month ORDER BY c.n DESC, c.departure_country))::INTEGER AS country_rank,
       c.departure_country, c.n AS num_publications, c.n / sum(c.n) OVER (PARTITION BY c.month) AS share,
       coalesce(before.n, 0) AS previous_publications
FROM counts c
LEFT JOIN counts before ON before.departure_country = c.departure_country AND before.month = c.month - INTERVAL 1 MONTH
QUALIFY country_rank <= 3
