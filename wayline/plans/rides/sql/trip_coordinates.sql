-- uses: plans.rides/points
WITH located AS (
    SELECT pk_trip_id, d.lat AS departure_lat, d.lon AS departure_lon, a.lat AS arrival_lat, a.lon AS arrival_lon, price_per_seat,
           sin(radians(a.lat - d.lat) / 2) ^ 2 + cos(radians(d.lat)) * cos(radians(a.lat)) * sin(radians(a.lon - d.lon) / 2) ^ 2 AS h
    FROM trips LEFT JOIN points d ON d.text = departure_gps_coordinate LEFT JOIN points a ON a.text = arrival_gps_coordinate
)
SELECT * EXCLUDE (price_per_seat, h), 2 * 6371 * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END)) AS distance_km,
       price_per_seat / nullif(distance_km, 0) AS price_per_km
FROM located
