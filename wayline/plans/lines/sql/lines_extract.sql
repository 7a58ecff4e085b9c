-- Every column but the random uuid_line.
-- uses: plans.lines/line_entries
SELECT response_id, ds, fetched_at, pk_line_id, line_name, transport_type, line_public_number, data_owner_code,
       destination_name_50, line_planning_number, line_direction, 'http://transit.example/line/' AS source_system,
       reason IS NULL AS accepted
FROM line_entries
