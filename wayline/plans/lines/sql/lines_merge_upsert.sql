-- uses: plans.lines/staged_verdicts
WITH staged AS (
    SELECT * EXCLUDE (ds, copies, verdict), ds::TIMESTAMP AS load_timestamp
    FROM staged_verdicts
    WHERE verdict = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY pk_line_id ORDER BY ds DESC) = 1
)
SELECT * FROM transit_lines ANTI JOIN staged USING (pk_line_id)
UNION ALL BY NAME
SELECT staged.* FROM staged LEFT JOIN transit_lines USING (pk_line_id)
