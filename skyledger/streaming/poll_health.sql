SELECT date_trunc('hour', fetched_at) - to_hours(back) AS window_start, count(*) AS polls,
       count(*) FILTER (reason = 'http_error') AS failed, count(*) FILTER (reason <> 'http_error') AS rejected,
       count(*) - count(reason) AS loadable, count(reason) / count(*) AS error_share
FROM ${checked_polls}, range(3) AS windows(back)
GROUP BY ALL
