WITH changes AS (
    SELECT city_id, date, row_number() OVER city AS position, avg_temperature - lag(avg_temperature) OVER city AS change,
           CASE WHEN change > 1e-9 THEN 'INCREASING' WHEN change < -1e-9 THEN 'DECREASING' END AS direction
    FROM ${daily_means}
    WINDOW city AS (PARTITION BY city_id ORDER BY date)
),
streaks AS (
    SELECT *, position - row_number() OVER (PARTITION BY city_id, direction ORDER BY date) AS streak
    FROM changes
    WHERE direction IS NOT NULL
)
SELECT city_id, min(date) AS start_date, max(date) AS end_date, direction, count(*) AS days, sum(change) AS total_change
FROM streaks
GROUP BY city_id, direction, streak
HAVING count(*) >= 3
