-- uses: plans.lines/usable_responses
-- uses: plans.lines/line_members
WITH listed AS (
    SELECT pk_line_id, max(ds) AS last_listed FROM line_members GROUP BY pk_line_id
), latest AS (
    SELECT max(ds) AS check_day FROM usable_responses WHERE usable
)
SELECT pk_line_id, last_listed, max(load_timestamp) AS last_loaded, count(*) AS num_rows
FROM transit_lines LEFT JOIN listed USING (pk_line_id), latest
WHERE check_day IS NOT NULL AND last_listed IS DISTINCT FROM check_day
GROUP BY pk_line_id, last_listed
