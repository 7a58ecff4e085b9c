-- uses: plans.lines/daily_snapshots
WITH lines AS (
    SELECT *, (line_name, transport_type, line_public_number, data_owner_code, destination_name_50,
               line_planning_number, line_direction) AS line
    FROM daily_snapshots
), marked AS (
    SELECT *, line IS DISTINCT FROM lag(line) OVER (PARTITION BY pk_line_id ORDER BY ds) AS starts FROM lines
), numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY pk_line_id ORDER BY ds))::INTEGER AS version_number FROM marked
), versions AS (
    SELECT pk_line_id, version_number, min(ds) AS valid_from, count(*) AS days_seen, line_name, transport_type,
           line_public_number, data_owner_code, destination_name_50, line_planning_number, line_direction
    FROM numbered
    GROUP BY ALL
)
SELECT pk_line_id, version_number, valid_from,
       lead(valid_from) OVER (PARTITION BY pk_line_id ORDER BY version_number) AS valid_to,
       * EXCLUDE (pk_line_id, version_number, valid_from)
FROM versions
