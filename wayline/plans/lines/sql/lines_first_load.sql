-- Every column but the random uuid_line.
-- uses: plans.lines/daily_snapshots
SELECT * EXCLUDE (ds, fetched_at), TIMESTAMP '2022-12-26' AS load_timestamp, 'http://transit.example/line/' AS source_system
FROM daily_snapshots
QUALIFY row_number() OVER (PARTITION BY pk_line_id ORDER BY ds DESC) = 1
