WITH months AS (
    SELECT city_id, date_trunc('month', date)::DATE AS month, avg(avg_temperature) AS avg_temperature, count(*) AS days_observed
    FROM ${daily_means}
    GROUP BY ALL
)
SELECT m.*, p.avg_temperature AS prior_year_temperature, p.days_observed AS prior_year_days,
       m.avg_temperature - p.avg_temperature AS temperature_difference
FROM months m LEFT JOIN months p ON p.city_id = m.city_id AND p.month = m.month - INTERVAL 1 YEAR
