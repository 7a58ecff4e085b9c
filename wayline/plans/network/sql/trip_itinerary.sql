-- uses: plans.rides/points
WITH RECURSIVE legs AS MATERIALIZED (
    SELECT pk_step_id, fk_trip_id, price_per_seat, d.lat AS from_lat, d.lon AS from_lon, a.lat AS to_lat, a.lon AS to_lon
    FROM trip_steps JOIN points d ON d.text = departure_gps_coordinate JOIN points a ON a.text = arrival_gps_coordinate
), walk (fk_trip_id, pk_step_id, step_number, running_price, lat, lon, goal_lat, goal_lon, arrived, used) AS (
    SELECT pk_trip_id, NULL::BIGINT, 0, 0::BIGINT, d.lat, d.lon, a.lat, a.lon, false, []::BIGINT[]
    FROM trips JOIN points d ON d.text = departure_gps_coordinate LEFT JOIN points a ON a.text = arrival_gps_coordinate
    UNION ALL
    SELECT w.fk_trip_id, l.pk_step_id, step_number + 1, running_price + price_per_seat, to_lat, to_lon, goal_lat, goal_lon,
           coalesce(to_lat = goal_lat AND to_lon = goal_lon, false), list_append(used, l.pk_step_id)
    FROM walk w JOIN legs l ON l.fk_trip_id = w.fk_trip_id AND from_lat = lat AND from_lon = lon
    WHERE NOT arrived AND NOT list_contains(used, l.pk_step_id)
    QUALIFY row_number() OVER (PARTITION BY w.fk_trip_id ORDER BY l.pk_step_id) = 1
)
SELECT s.pk_step_id, s.fk_trip_id, step_number, running_price,
       s.fk_trip_id IN (SELECT fk_trip_id FROM walk WHERE arrived) AS trip_complete
FROM trip_steps s JOIN trips ON pk_trip_id = s.fk_trip_id LEFT JOIN walk w ON w.pk_step_id = s.pk_step_id
