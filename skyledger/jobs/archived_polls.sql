-- The last archivable poll of every requested city and run hour.
SELECT *,
       'weather_' || requested_city || '_' || strftime(run_hour, '%Y%m%d_%H') || '.json' AS file_name,
       count(*) OVER (PARTITION BY requested_city, date_trunc('hour', run_hour)) - 1 AS replaced_polls
FROM ${checked_polls}
WHERE archivable
QUALIFY row_number() OVER (
    PARTITION BY requested_city, date_trunc('hour', run_hour) ORDER BY fetched_at DESC, poll_id DESC
) = 1
