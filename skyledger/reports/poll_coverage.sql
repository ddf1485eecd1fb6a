WITH polls AS (SELECT requested_city, floor(epoch(run_hour) / 3600)::BIGINT AS hour, reason FROM ${checked_polls}),
schedule AS (SELECT unnest(range(min(hour), max(hour) + 1)) AS hour FROM polls),
grid AS (
    SELECT c.requested_city, s.hour, count(p.hour) > 0 AS polled, count(p.hour) FILTER (reason IS NULL) > 0 AS loadable
    FROM (SELECT DISTINCT requested_city FROM tracked_cities) c
    LEFT JOIN schedule s ON true
    LEFT JOIN polls p ON p.requested_city = c.requested_city AND p.hour = s.hour
    GROUP BY ALL
),
gaps AS (
    SELECT *, hour - coalesce(max(hour) FILTER (loadable) OVER city, min(hour) OVER city - 1) AS gap_so_far
    FROM grid
    WINDOW city AS (PARTITION BY requested_city ORDER BY hour)
)
SELECT requested_city, count(hour) AS expected_hours, count(*) FILTER (polled) AS polled_hours,
       count(*) FILTER (loadable) AS loadable_hours, coalesce(max(gap_so_far), 0) AS longest_gap_hours
FROM gaps
GROUP BY requested_city
