-- uses: plans.lines/usable_responses
-- uses: plans.lines/line_entries
SELECT response_id, NULL::VARCHAR AS pk_line_id, ds, url,
       CASE WHEN http_status = 200 THEN 'bad_body' ELSE 'bad_status' END AS reason
FROM usable_responses WHERE NOT usable
UNION ALL
SELECT response_id, pk_line_id, ds, url, reason FROM line_entries WHERE reason IS NOT NULL
