-- uses: plans.lines/line_entries
-- uses: plans.lines/daily_snapshots
WITH runs AS (
    SELECT unnest(generate_series(DATE '2022-12-20', DATE '2022-12-25', INTERVAL 1 DAY))::DATE AS ds
), stored_before AS (
    SELECT runs.ds, pk_line_id FROM runs, transit_lines
    UNION ALL
    SELECT DISTINCT runs.ds, s.pk_line_id
    FROM runs JOIN daily_snapshots s ON s.ds >= DATE '2022-12-20' AND s.ds < runs.ds
    WHERE s.pk_line_id NOT IN (SELECT pk_line_id FROM transit_lines)
), counts AS (
    SELECT ds,
           (SELECT count(*) FROM line_entries e WHERE e.ds = runs.ds) AS extracted,
           (SELECT count(reason) FROM line_entries e WHERE e.ds = runs.ds) AS rejected,
           (SELECT count(*) FROM daily_snapshots s WHERE s.ds = runs.ds) AS staged,
           (SELECT count(*) FROM daily_snapshots s ANTI JOIN stored_before USING (ds, pk_line_id) WHERE s.ds = runs.ds) AS inserted,
           (SELECT count(*) FROM stored_before b SEMI JOIN daily_snapshots USING (ds, pk_line_id) WHERE b.ds = runs.ds) AS updated,
           (SELECT count(*) FROM stored_before b ANTI JOIN daily_snapshots USING (ds, pk_line_id) WHERE b.ds = runs.ds) AS retained
    FROM runs
)
SELECT *, inserted + updated + retained AS total_rows FROM counts
