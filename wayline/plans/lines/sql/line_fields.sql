-- The direct fields of members that are objects; of a repeated name, the last.
-- uses: plans.lines/line_members
SELECT m.response_id, m.ds, m.pk_line_id, f.key AS field_name, f.type, f.value ->> '$' AS text
FROM line_members m, json_each(coalesce(m.fields, '{}')) f
QUALIFY row_number() OVER (PARTITION BY m.response_id, m.pk_line_id, f.key ORDER BY f.id DESC) = 1
