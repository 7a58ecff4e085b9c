-- uses: plans.lines/usable_responses
SELECT ds, url, count(*) OVER page AS attempts, fetched_at AS last_attempt_at, http_status AS last_status,
       (SELECT max(ds) FROM usable_responses e WHERE e.usable AND e.url = r.url AND e.ds < r.ds) AS last_usable_ds
FROM usable_responses r
WINDOW page AS (PARTITION BY ds, url)
QUALIFY NOT bool_or(usable) OVER page AND row_number() OVER (page ORDER BY fetched_at DESC, response_id DESC) = 1
