-- The lines after one load of all responses and a replay of the repairs. Every column but the random uuid_line.
-- uses: plans.lines/lines_extract_and_load
-- uses: plans.lines/lines_quarantine
WITH last_repairs AS (
    SELECT * FROM line_repairs QUALIFY row_number() OVER (PARTITION BY response_id, pk_line_id ORDER BY repair_id DESC) = 1
), fields AS (
    SELECT r.response_id, r.pk_line_id, f.key AS field_name, f.value ->> '$' AS text
    FROM last_repairs r,
         json_each(CASE WHEN json_valid(corrected_json) THEN if(json_type(corrected_json) = 'OBJECT', corrected_json, '{}') ELSE '{}' END) f
    WHERE EXISTS (FROM lines_quarantine q WHERE q.response_id = r.response_id AND coalesce(q.pk_line_id = r.pk_line_id, true))
    QUALIFY row_number() OVER (PARTITION BY repair_id, f.key ORDER BY f.id DESC) = 1
), repaired AS (
    SELECT response_id, pk_line_id,
           max(text) FILTER (field_name = 'LineName') AS line_name,
           max(text) FILTER (field_name = 'TransportType' AND text IN ('BUS', 'TRAIN', 'METRO', 'BOAT', 'TRAM')) AS transport_type,
           max(text) FILTER (field_name = 'LinePublicNumber') AS line_public_number,
           max(text) FILTER (field_name = 'DataOwnerCode') AS data_owner_code,
           max(text) FILTER (field_name = 'DestinationName50') AS destination_name_50,
           max(text) FILTER (field_name = 'LinePlanningNumber') AS line_planning_number,
           max(try_cast(text AS BIGINT)) FILTER (field_name = 'LineDirection' AND regexp_full_match(text, '-?[0-9]+')) AS line_direction
    FROM fields
    GROUP BY response_id, pk_line_id
    HAVING data_owner_code IS NOT NULL AND line_planning_number IS NOT NULL AND line_direction IS NOT NULL
), winners AS (
    SELECT response_id, pk_line_id
    FROM (SELECT response_id, pk_line_id FROM line_entries WHERE reason IS NULL UNION ALL SELECT response_id, pk_line_id FROM repaired)
    JOIN usable_responses USING (response_id)
    QUALIFY row_number() OVER (PARTITION BY pk_line_id ORDER BY ds DESC, fetched_at DESC, response_id DESC) = 1
), staged AS (
    SELECT * EXCLUDE (response_id), TIMESTAMP '2022-12-27' AS load_timestamp, 'http://transit.example/line/' AS source_system
    FROM repaired JOIN winners USING (response_id, pk_line_id)
)
SELECT * FROM lines_extract_and_load ANTI JOIN staged USING (pk_line_id)
UNION ALL BY NAME
SELECT staged.* FROM staged LEFT JOIN lines_extract_and_load USING (pk_line_id)
