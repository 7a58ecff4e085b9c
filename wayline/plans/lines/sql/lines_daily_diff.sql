-- uses: plans.lines/daily_snapshots
WITH deliveries AS (
    SELECT ds, lag(ds) OVER (ORDER BY ds) AS previous_ds FROM (SELECT DISTINCT ds FROM daily_snapshots)
), lines AS (
    SELECT ds, pk_line_id, line_name, (line_name, transport_type, line_public_number, data_owner_code,
           destination_name_50, line_planning_number, line_direction) AS line
    FROM daily_snapshots
), compared AS (
    SELECT DISTINCT d.ds, l.pk_line_id, d.previous_ds
    FROM deliveries d JOIN lines l ON l.ds IN (d.ds, d.previous_ds)
    WHERE d.previous_ds IS NOT NULL
)
SELECT c.ds, c.pk_line_id, c.previous_ds,
       CASE WHEN o.ds IS NULL THEN 'added' WHEN n.ds IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.line_name AS old_line_name, n.line_name AS new_line_name
FROM compared c
LEFT JOIN lines o ON o.ds = c.previous_ds AND o.pk_line_id = c.pk_line_id
LEFT JOIN lines n ON n.ds = c.ds AND n.pk_line_id = c.pk_line_id
WHERE o.line IS DISTINCT FROM n.line
