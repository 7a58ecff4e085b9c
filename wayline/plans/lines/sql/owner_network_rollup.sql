-- uses: plans.lines/lines_latest_per_key
WITH lines AS (
    SELECT *, (data_owner_code, line_planning_number) AS route,
           count(DISTINCT line_direction) OVER (PARTITION BY data_owner_code, line_planning_number) AS directions,
           count(DISTINCT line_direction) OVER (PARTITION BY data_owner_code, line_planning_number, transport_type) AS type_directions
    FROM lines_latest_per_key
)
SELECT CASE grouping(data_owner_code, transport_type) WHEN 0 THEN 'type' WHEN 1 THEN 'owner' ELSE 'total' END AS group_level,
       data_owner_code, transport_type, count(*) AS num_lines, count(DISTINCT route) AS num_routes,
       CASE WHEN grouping(transport_type) = 0 THEN count(DISTINCT route) FILTER (type_directions = 1)
            ELSE count(DISTINCT route) FILTER (directions = 1) END AS one_way_routes,
       count(DISTINCT line_public_number) AS num_public_numbers
FROM lines
GROUP BY ROLLUP (data_owner_code, transport_type)
