-- uses: plans.lines/first_batch
WITH movements AS (
    SELECT load_timestamp::DATE AS load_date, true AS stored, pk_line_id IN (SELECT pk_line_id FROM first_batch) AS replaced
    FROM transit_lines
    UNION ALL
    SELECT ds, false, false FROM first_batch LEFT JOIN transit_lines USING (pk_line_id)
)
SELECT load_date, count(*) FILTER (stored) AS rows_before, count(*) FILTER (replaced) AS rows_replaced,
       count(*) FILTER (NOT replaced) AS rows_after, bool_or(replaced OR NOT stored) AS rewritten
FROM movements
GROUP BY load_date
