WITH days AS ${daily_means}
SELECT d.city_id, d.date, d.avg_temperature, count(b.date) AS baseline_days,
       CASE WHEN baseline_days >= 10 THEN avg(b.avg_temperature) END AS baseline_temperature,
       d.avg_temperature - baseline_temperature AS anomaly,
       CASE WHEN stddev_samp(b.avg_temperature) >= 0.001 THEN anomaly / stddev_samp(b.avg_temperature) END AS z_score
FROM days d LEFT JOIN days b ON b.city_id = d.city_id AND b.date BETWEEN d.date - 30 AND d.date - 1
GROUP BY d.city_id, d.date, d.avg_temperature
