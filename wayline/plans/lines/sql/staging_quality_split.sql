-- uses: plans.lines/staged_verdicts
SELECT uuid_line, ds, pk_line_id, copies, verdict FROM staged_verdicts
