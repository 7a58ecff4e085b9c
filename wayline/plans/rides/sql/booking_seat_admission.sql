-- uses: plans.rides/live_trips
-- uses: plans.rides/distinct_bookings
WITH RECURSIVE first_deliveries AS (
    SELECT * FROM booking_feed
    WHERE COLUMNS(*) IS NOT NULL AND pk_booking_id NOT IN (SELECT pk_booking_id FROM bookings)
    QUALIFY row_number() OVER (PARTITION BY pk_booking_id ORDER BY feed_id) = 1
), free AS (
    SELECT pk_step_id AS fk_step_id, greatest(t.number_of_seats - coalesce(sum(b.number_of_seats), 0), 0)::BIGINT AS seats
    FROM trip_steps s
    JOIN live_trips t ON pk_trip_id = s.fk_trip_id
    LEFT JOIN distinct_bookings b ON b.fk_step_id = pk_step_id AND b.number_of_seats > 0
    GROUP BY pk_step_id, t.number_of_seats
), requests AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY fk_step_id ORDER BY received_at, feed_id) AS turn
    FROM first_deliveries
    WHERE number_of_seats > 0
), decisions (turn, pk_booking_id, fk_step_id, number_of_seats, admitted, seats_left) AS (
    SELECT 0::BIGINT, NULL::BIGINT, fk_step_id, NULL::BIGINT, NULL::BOOLEAN, seats FROM free
    UNION ALL
    SELECT r.turn, r.pk_booking_id, r.fk_step_id, r.number_of_seats, r.number_of_seats <= d.seats_left,
           d.seats_left - CASE WHEN r.number_of_seats <= d.seats_left THEN r.number_of_seats ELSE 0 END
    FROM decisions d JOIN requests r ON r.fk_step_id = d.fk_step_id AND r.turn = d.turn + 1
)
SELECT * EXCLUDE (turn) FROM decisions WHERE turn > 0
