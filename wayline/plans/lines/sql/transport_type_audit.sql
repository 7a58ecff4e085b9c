-- uses: plans.lines/line_entries
SELECT data_owner_code, raw_type, transport_type, count(*) AS num_entries, count(DISTINCT pk_line_id) AS num_lines
FROM line_entries
GROUP BY ALL
