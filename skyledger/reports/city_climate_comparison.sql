SELECT city_id, month, city_name, country, avg_temperature,
       avg(avg_temperature) OVER (PARTITION BY month) AS all_city_temperature,
       avg_temperature - all_city_temperature AS difference_to_all,
       CASE WHEN country IS NOT NULL THEN avg(avg_temperature) OVER (PARTITION BY month, country) END AS country_temperature,
       avg_temperature - country_temperature AS difference_to_country
FROM ${monthly_avg_temperature} LEFT JOIN dim_city USING (city_id)
