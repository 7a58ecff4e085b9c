-- The members of usable bodies; of a repeated name, the last.
-- uses: plans.lines/usable_responses
SELECT r.response_id, r.ds, r.url, r.fetched_at, m.key AS pk_line_id,
       CASE WHEN m.type = 'OBJECT' THEN m.value END AS fields
FROM usable_responses r, json_each(CASE WHEN r.usable THEN r.body ELSE '{}' END) m
QUALIFY row_number() OVER (PARTITION BY r.response_id, m.key ORDER BY m.id DESC) = 1
