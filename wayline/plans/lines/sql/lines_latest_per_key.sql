SELECT *, count(*) OVER (PARTITION BY pk_line_id) - 1 AS rows_removed
FROM transit_lines
QUALIFY row_number() OVER (PARTITION BY pk_line_id ORDER BY load_timestamp DESC NULLS LAST, uuid_line DESC) = 1
