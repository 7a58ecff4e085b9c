SELECT uuid_line, pk_line_id, line_name, transport_type, line_public_number, data_owner_code, destination_name_50,
       line_planning_number, line_direction, ds::TIMESTAMP AS load_timestamp, source_system, ds
FROM line_staging
WHERE data_owner_code IS NOT NULL AND line_planning_number IS NOT NULL AND line_direction IS NOT NULL
