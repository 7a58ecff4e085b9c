-- uses: plans.lines/daily_snapshots
WITH delivered AS (
    SELECT pk_line_id, data_owner_code,
           json_array(line_name, transport_type, line_public_number, data_owner_code, destination_name_50,
                      line_planning_number, line_direction) AS line
    FROM daily_snapshots
    QUALIFY row_number() OVER (PARTITION BY pk_line_id ORDER BY ds DESC) = 1
), stored AS (
    SELECT pk_line_id,
           first(data_owner_code ORDER BY line_name NULLS FIRST, transport_type NULLS FIRST,
                 line_public_number NULLS FIRST, data_owner_code) AS data_owner_code,
           list(DISTINCT json_array(line_name, transport_type, line_public_number, data_owner_code,
                                    destination_name_50, line_planning_number, line_direction)) AS lines
    FROM transit_lines GROUP BY pk_line_id
)
SELECT coalesce(d.data_owner_code, s.data_owner_code) AS data_owner_code,
       count(*) FILTER (line IS NOT NULL AND lines = [line]) AS in_sync,
       count(*) FILTER (line IS NOT NULL AND lines <> [line]) AS outdated,
       count(*) FILTER (lines IS NULL) AS missing,
       count(*) FILTER (line IS NULL) AS unconfirmed
FROM delivered d FULL JOIN stored s USING (pk_line_id)
GROUP BY 1
