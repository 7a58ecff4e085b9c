SELECT count(*) FILTER (deleted_at_date IS NULL) AS num_trips, count(*) AS num_trips_with_deleted,
       count(*) FILTER (deleted_at_date IS NULL AND created_at_date <> TIMESTAMP '2022-12-01') AS num_trips_half_open
FROM trips
WHERE created_at_date BETWEEN TIMESTAMP '2022-11-01' AND TIMESTAMP '2022-12-01'
