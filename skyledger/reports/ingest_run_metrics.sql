WITH polls AS (
    SELECT run_hour, reason,
           (SELECT count(*) FROM current_weather s
            WHERE s.city_name = p.city_name AND s.observation_time = p.observation_time) AS stored_rows,
           city_name IS NOT NULL AND observation_time IS NOT NULL AND row_number() OVER (
               PARTITION BY reason, city_name, observation_time ORDER BY fetched_at, poll_id
           ) > 1 AS polled_before
    FROM ${checked_polls} p
)
SELECT run_hour, count(*) AS polls,
       count(*) FILTER (reason = 'http_error') AS failed, count(*) FILTER (reason <> 'http_error') AS rejected,
       count(*) FILTER (reason IS NULL AND stored_rows = 0 AND NOT polled_before) AS inserted,
       count(*) FILTER (reason IS NULL AND (stored_rows > 0 OR polled_before)) AS updated,
       coalesce(sum(greatest(stored_rows, 1)) FILTER (reason IS NULL), 0)::BIGINT AS rows_affected
FROM polls
GROUP BY run_hour
