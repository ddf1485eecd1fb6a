WITH marks AS (
    SELECT *, max(high) OVER earlier AS record_high, min(low) OVER earlier AS record_low
    FROM ${daily_extremes}
    WINDOW earlier AS (PARTITION BY city_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT city_id, date, 'high' AS kind, high AS temperature, record_high AS previous_record,
       (SELECT min(e.date) FROM marks e WHERE e.city_id = m.city_id AND e.high = m.record_high) AS previous_date
FROM marks m WHERE high > record_high
UNION ALL
SELECT city_id, date, 'low', low, record_low,
       (SELECT min(e.date) FROM marks e WHERE e.city_id = m.city_id AND e.low = m.record_low)
FROM marks m WHERE low < record_low
