WITH highs AS (FROM ${daily_extremes} WHERE high IS NOT NULL),
thresholds AS (SELECT city_id, list(high ORDER BY high)[(9 * count(*) + 9) // 10] AS threshold FROM highs GROUP BY city_id),
hot AS (
    SELECT *, date - (row_number() OVER (PARTITION BY city_id ORDER BY date))::INT AS wave
    FROM highs JOIN thresholds USING (city_id)
    WHERE high > threshold
)
SELECT city_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days, threshold, max(high) AS peak_temperature
FROM hot
GROUP BY city_id, wave, threshold
HAVING count(*) >= 3
