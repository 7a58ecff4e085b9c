SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) - quarters * INTERVAL 15 MINUTE AS window_start, count(*) AS responses,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures, count(*) FILTER (http_status IS NULL) AS timeouts,
       failures / responses AS failure_rate, 2 * failures > responses AS alert
FROM (SELECT DISTINCT response_id, fetched_at, http_status FROM line_responses), range(4) AS earlier (quarters)
GROUP BY window_start
