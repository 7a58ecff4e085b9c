-- uses: plans.lines/usable_responses
SELECT ds, count(*) AS responses, count(*) FILTER (r.usable) AS usable,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS bad_status,
       count(*) FILTER (http_status = 200 AND NOT r.usable) AS bad_body,
       bool_or(r.usable) AS proceed
FROM usable_responses r
GROUP BY ds
