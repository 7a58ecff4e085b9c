-- Each response once, and whether its status is 200 and its body one JSON object.
SELECT *,
       coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS usable
FROM (SELECT DISTINCT * FROM line_responses)
