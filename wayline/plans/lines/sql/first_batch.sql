-- The mergeable rows of the earliest staged batch.
-- uses: plans.lines/staged_verdicts
SELECT * FROM staged_verdicts WHERE verdict = 'accepted' AND ds = (SELECT min(ds) FROM line_staging)
