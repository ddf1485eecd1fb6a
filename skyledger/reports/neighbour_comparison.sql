WITH months AS ${monthly_avg_temperature}
SELECT m.city_id, m.month, m.avg_temperature, count(o.city_id) AS neighbours,
       avg(o.avg_temperature) AS neighbour_temperature, m.avg_temperature - avg(o.avg_temperature) AS difference
FROM months m
LEFT JOIN ${nearby_cities} n ON n.city_id = m.city_id
LEFT JOIN months o ON o.city_id = n.other_id AND o.month = m.month
GROUP BY m.city_id, m.month, m.avg_temperature
