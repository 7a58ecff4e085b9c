SELECT b.feed_id AS booking_feed_id, t.feed_id AS trip_feed_id, pk_trip_id, pk_booking_id, fk_passenger_id,
       b.received_at AS booked_at, t.received_at AS cancelled_at
FROM booking_feed b JOIN trip_feed t ON pk_trip_id = fk_trip_id
WHERE deleted_at_date IS NOT NULL AND fk_passenger_id IS NOT NULL
  AND t.received_at BETWEEN b.received_at - INTERVAL 1 HOUR AND b.received_at + INTERVAL 48 HOUR
