SELECT city_id, local_time::DATE AS local_date, avg(temperature) AS avg_temperature, min(temp_min) AS min_temperature,
       max(temp_max) AS max_temperature, avg(humidity) AS avg_humidity, count(*) AS observation_count
FROM ${local_facts}
GROUP BY ALL
