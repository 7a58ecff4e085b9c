-- The numbers in every GeoJSON text of a trip or step that is a valid point.
WITH texts AS (
    SELECT unnest([departure_gps_coordinate, arrival_gps_coordinate]) AS text FROM trips
    UNION
    SELECT unnest([departure_gps_coordinate, arrival_gps_coordinate]) FROM trip_steps
), documents AS (
    SELECT text, CASE WHEN json_valid(text) THEN text::JSON END AS document FROM texts
), numbers AS (
    SELECT text, try_cast(document ->> '$.coordinates[0]' AS DOUBLE) AS lat, try_cast(document ->> '$.coordinates[1]' AS DOUBLE) AS lon
    FROM documents
    WHERE (document ->> '$.type') = 'Point' AND json_array_length(document, '$.coordinates') = 2
      AND json_type(document, '$.coordinates[0]') <> 'VARCHAR' AND json_type(document, '$.coordinates[1]') <> 'VARCHAR'
)
SELECT * FROM numbers WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
