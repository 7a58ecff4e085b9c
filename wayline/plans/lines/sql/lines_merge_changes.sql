-- uses: plans.lines/first_batch
SELECT coalesce(n.pk_line_id, o.pk_line_id) AS pk_line_id,
       CASE WHEN count(n.pk_line_id) = 0 THEN 'retain' WHEN count(o.pk_line_id) = 0 THEN 'insert' ELSE 'update' END AS action,
       count(o.pk_line_id) AS destination_rows,
       CASE WHEN count(n.pk_line_id) > 0 AND count(o.pk_line_id) > 0 THEN concat_ws(',',
           CASE WHEN bool_or(n.data_owner_code IS DISTINCT FROM o.data_owner_code) THEN 'data_owner_code' END,
           CASE WHEN bool_or(n.destination_name_50 IS DISTINCT FROM o.destination_name_50) THEN 'destination_name_50' END,
           CASE WHEN bool_or(n.line_direction IS DISTINCT FROM o.line_direction) THEN 'line_direction' END,
           CASE WHEN bool_or(n.line_name IS DISTINCT FROM o.line_name) THEN 'line_name' END,
           CASE WHEN bool_or(n.line_planning_number IS DISTINCT FROM o.line_planning_number) THEN 'line_planning_number' END,
           CASE WHEN bool_or(n.line_public_number IS DISTINCT FROM o.line_public_number) THEN 'line_public_number' END,
           CASE WHEN bool_or(n.transport_type IS DISTINCT FROM o.transport_type) THEN 'transport_type' END)
       END AS changed_columns
FROM first_batch n FULL JOIN transit_lines o ON n.pk_line_id = o.pk_line_id
GROUP BY 1
