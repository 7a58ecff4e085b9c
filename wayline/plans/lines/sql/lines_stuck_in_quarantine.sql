-- uses: plans.lines/line_entries
WITH seen AS (
    SELECT pk_line_id, max(ds) FILTER (reason IS NULL) AS last_accepted, max(ds) AS last_seen
    FROM line_entries GROUP BY ALL
)
SELECT pk_line_id, last_accepted, min(ds) AS refused_since, count(DISTINCT ds) AS days_refused,
       string_agg(DISTINCT reason, ',' ORDER BY reason) FILTER (ds = last_seen) AS latest_reasons
FROM line_entries JOIN seen USING (pk_line_id)
WHERE last_accepted IS NULL OR ds > last_accepted
GROUP BY pk_line_id, last_accepted
