SELECT *, list_reduce(
           list(avg_temperature) OVER (PARTITION BY city_id ORDER BY date),
           lambda smoothed, mean: 0.25 * mean + 0.75 * smoothed
       ) AS smoothed_temperature
FROM ${daily_means}
