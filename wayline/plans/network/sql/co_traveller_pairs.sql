WITH seats AS (
    SELECT DISTINCT fk_trip_id, fk_step_id, fk_passenger_id FROM bookings
)
SELECT a.fk_passenger_id AS passenger_a, b.fk_passenger_id AS passenger_b,
       count(DISTINCT fk_trip_id) AS shared_trips, count(*) AS shared_steps
FROM seats a JOIN seats b USING (fk_trip_id, fk_step_id)
WHERE a.fk_passenger_id < b.fk_passenger_id
GROUP BY ALL
HAVING shared_trips >= 2
