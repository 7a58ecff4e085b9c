-- uses: plans.rides/live_trips
SELECT departure_country, count(*) AS num_publications
FROM live_trips
WHERE created_at_date BETWEEN TIMESTAMP '2022-11-01' AND TIMESTAMP '2022-12-01'
GROUP BY departure_country
QUALIFY row_number() OVER (ORDER BY count(*) DESC, departure_country) = 1
