-- uses: plans.lines/lines_merge_upsert
-- uses: plans.lines/daily_snapshots
WITH delivered AS (
    SELECT *, ds::TIMESTAMP AS load_timestamp
    FROM daily_snapshots
    WHERE ds BETWEEN DATE '2022-12-20' AND DATE '2022-12-25'
    QUALIFY row_number() OVER (PARTITION BY pk_line_id ORDER BY ds DESC) = 1
), loaded AS (
    SELECT * FROM lines_merge_upsert ANTI JOIN delivered USING (pk_line_id)
    UNION ALL BY NAME
    SELECT delivered.* FROM delivered LEFT JOIN lines_merge_upsert USING (pk_line_id)
), stages AS (
    SELECT 'created' AS stage, * FROM transit_lines
    UNION ALL BY NAME
    SELECT 'merged' AS stage, * FROM lines_merge_upsert
    UNION ALL BY NAME
    SELECT 'loaded' AS stage, * FROM loaded
    UNION ALL BY NAME
    SELECT 'repaired' AS stage, * FROM loaded
    QUALIFY row_number() OVER (PARTITION BY pk_line_id ORDER BY load_timestamp DESC NULLS LAST, uuid_line DESC) = 1
)
SELECT stage, load_timestamp::DATE AS load_date, transport_type, count(*) AS num_rows,
       count(DISTINCT pk_line_id) AS num_lines, count(DISTINCT line_public_number) AS num_public_numbers
FROM stages
GROUP BY ALL
