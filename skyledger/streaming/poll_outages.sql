WITH failures AS (
    SELECT *, (lag(fetched_at) OVER city >= fetched_at - INTERVAL 90 MINUTES) IS NOT true AS opens
    FROM (SELECT DISTINCT * FROM api_polls WHERE http_status IS NULL OR http_status >= 400)
    WINDOW city AS (PARTITION BY requested_city ORDER BY fetched_at, poll_id)
)
SELECT requested_city, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure, count(*) AS failed_polls,
       count(*) - count(http_status) AS timeouts
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY requested_city ORDER BY fetched_at, poll_id) AS outage FROM failures)
GROUP BY requested_city, outage
