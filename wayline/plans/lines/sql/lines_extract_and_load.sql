-- The lines after one load of all responses. Every column but the random uuid_line.
-- uses: plans.lines/daily_snapshots
WITH staged AS (
    SELECT * EXCLUDE (ds, fetched_at), TIMESTAMP '2022-12-26' AS load_timestamp, 'http://transit.example/line/' AS source_system
    FROM daily_snapshots
    QUALIFY row_number() OVER (PARTITION BY pk_line_id ORDER BY ds DESC) = 1
)
SELECT * EXCLUDE (uuid_line) FROM transit_lines ANTI JOIN staged USING (pk_line_id)
UNION ALL BY NAME
SELECT staged.* FROM staged LEFT JOIN transit_lines USING (pk_line_id)
