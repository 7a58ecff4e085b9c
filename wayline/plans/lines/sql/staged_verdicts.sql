-- Each different staged row with its copies and verdict.
WITH checked AS (
    SELECT *, count(*) AS copies,
           CASE WHEN data_owner_code IS NULL OR line_planning_number IS NULL OR line_direction IS NULL THEN 'missing_required'
                WHEN transport_type NOT IN ('BUS', 'TRAIN', 'METRO', 'BOAT', 'TRAM') THEN 'bad_transport_type' END AS defect
    FROM line_staging
    GROUP BY ALL
)
SELECT * EXCLUDE (defect),
       coalesce(defect, CASE WHEN count(*) FILTER (defect IS NULL) OVER (PARTITION BY ds, pk_line_id) > 1
                             THEN 'ambiguous_key' ELSE 'accepted' END) AS verdict
FROM checked
