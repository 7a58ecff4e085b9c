-- uses: plans.rides/points
WITH located AS (
    SELECT t.*, radians(d.lat) AS lat1, radians(d.lon) AS lon1, radians(a.lat) AS lat2, radians(a.lon) AS lon2
    FROM trips t JOIN points d ON d.text = departure_gps_coordinate JOIN points a ON a.text = arrival_gps_coordinate
), compared AS (
    SELECT w.pk_trip_id AS deleted_trip_id, o.pk_trip_id AS replacement_trip_id, o.price_per_seat,
           12742 * asin(least(1, sqrt(sin((o.lat1 - w.lat1) / 2) ^ 2 + cos(o.lat1) * cos(w.lat1) * sin((o.lon1 - w.lon1) / 2) ^ 2))) AS start_km,
           12742 * asin(least(1, sqrt(sin((o.lat2 - w.lat2) / 2) ^ 2 + cos(o.lat2) * cos(w.lat2) * sin((o.lon2 - w.lon2) / 2) ^ 2))) AS end_km,
           round((start_km + end_km) * 1000)::BIGINT AS detour_m
    FROM located w JOIN located o USING (departure_date)
    WHERE w.deleted_at_date IS NOT NULL AND o.deleted_at_date IS NULL AND o.number_of_seats > 0
)
SELECT deleted_trip_id, (row_number() OVER (PARTITION BY deleted_trip_id ORDER BY detour_m, replacement_trip_id))::INTEGER AS offer_rank,
       replacement_trip_id, detour_m, price_per_seat
FROM compared
WHERE start_km <= 10 AND end_km <= 10
QUALIFY offer_rank <= 3
