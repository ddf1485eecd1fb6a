SELECT * EXCLUDE (requested_city, run_hour, fetched_at, http_status, document, bad_columns, reason, archivable)
FROM ${checked_polls}
WHERE reason IS NULL
