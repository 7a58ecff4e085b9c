SELECT count(*) FILTER (deleted_at_date IS NULL) AS num_trips, count(*) AS num_trips_with_deleted
FROM trips
WHERE created_at_date BETWEEN TIMESTAMP '2022-11-30' AND TIMESTAMP '2022-12-31'
