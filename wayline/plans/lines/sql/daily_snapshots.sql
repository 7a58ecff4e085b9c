-- Per run date and line, the accepted entry that was fetched last.
-- uses: plans.lines/line_entries
SELECT ds, fetched_at, pk_line_id, line_name, transport_type, line_public_number, data_owner_code, destination_name_50,
       line_planning_number, line_direction
FROM line_entries
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY ds, pk_line_id ORDER BY fetched_at DESC, response_id DESC) = 1
