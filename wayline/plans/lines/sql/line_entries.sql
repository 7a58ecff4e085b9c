-- Typed line entries, with the reason for which each is refused, if any.
-- uses: plans.lines/line_members
-- uses: plans.lines/line_fields
WITH delivered AS (
    SELECT m.response_id, m.ds, m.url, m.fetched_at, m.pk_line_id, m.fields IS NOT NULL AS is_object,
           max(text) FILTER (field_name = 'LineName') AS line_name,
           max(text) FILTER (field_name = 'TransportType') AS raw_type,
           max(text) FILTER (field_name = 'LinePublicNumber') AS line_public_number,
           max(text) FILTER (field_name = 'DataOwnerCode') AS data_owner_code,
           max(text) FILTER (field_name = 'DestinationName50') AS destination_name_50,
           max(text) FILTER (field_name = 'LinePlanningNumber') AS line_planning_number,
           max(text) FILTER (field_name = 'LineDirection') AS raw_direction
    FROM line_members m LEFT JOIN line_fields f USING (response_id, pk_line_id)
    GROUP BY ALL
), typed AS (
    SELECT *,
           CASE WHEN raw_type IN ('BUS', 'TRAIN', 'METRO', 'BOAT', 'TRAM') THEN raw_type END AS transport_type,
           CASE WHEN regexp_full_match(raw_direction, '-?[0-9]+') THEN try_cast(raw_direction AS BIGINT) END AS line_direction
    FROM delivered
)
SELECT *,
       CASE WHEN NOT is_object THEN 'not_object'
            WHEN data_owner_code IS NULL THEN 'missing_owner'
            WHEN line_planning_number IS NULL THEN 'missing_planning_number'
            WHEN raw_direction IS NULL THEN 'missing_direction'
            WHEN line_direction IS NULL THEN 'bad_direction' END AS reason
FROM typed
