-- uses: plans.rides/live_trips
SELECT pk_trip_id, fk_driver_id, departure_country, departure_display_name, arrival_country, arrival_display_name,
       price_per_seat, count(*) FILTER (price_per_seat > 0) OVER route AS route_trips,
       median(price_per_seat) FILTER (price_per_seat > 0) OVER route AS route_median,
       price_per_seat / route_median AS price_ratio
FROM live_trips
WINDOW route AS (PARTITION BY departure_country, departure_display_name, arrival_country, arrival_display_name)
QUALIFY route_trips >= 5 AND (price_ratio > 3 OR price_per_seat * 3e0 < route_median)
