-- uses: plans.rides/live_trips
WITH members AS (
    SELECT pk_user_id, date_trunc('month', created_at_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', created_at_date)) AS cohort_size
    FROM ride_users
), activity AS (
    SELECT fk_driver_id AS pk_user_id, created_at_date::DATE AS day, true AS driving FROM live_trips
    UNION ALL
    SELECT fk_passenger_id, departure_date, false FROM bookings JOIN live_trips ON pk_trip_id = fk_trip_id
)
SELECT cohort_month, date_diff('month', cohort_month, day)::INTEGER AS month_offset, cohort_size,
       count(DISTINCT pk_user_id) AS active_users, count(DISTINCT pk_user_id) FILTER (driving) AS active_drivers,
       count(DISTINCT pk_user_id) FILTER (NOT driving) AS active_passengers, active_users / cohort_size AS retention
FROM members JOIN activity USING (pk_user_id)
WHERE day >= cohort_month
GROUP BY cohort_month, month_offset, cohort_size
