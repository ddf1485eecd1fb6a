WITH checked AS MATERIALIZED ${checked_polls},
usual_answers AS (
    SELECT requested_city, city_name, country
    FROM checked
    WHERE reason IS NULL AND city_name IS NOT NULL AND country IS NOT NULL
    GROUP BY requested_city, city_name, country
    QUALIFY row_number() OVER (PARTITION BY requested_city ORDER BY count(*) DESC, city_name, country) = 1
),
listed AS (
    SELECT requested_city, entries, coalesce(polls, 0) AS polls, city_name, country,
           first_value(requested_city) OVER (PARTITION BY city_name, country ORDER BY first_entry) AS first_name
    FROM (SELECT requested_city, count(*) AS entries, min(entry_id) AS first_entry FROM tracked_cities GROUP BY 1)
    LEFT JOIN (SELECT requested_city, count(*) AS polls FROM checked GROUP BY 1) USING (requested_city)
    LEFT JOIN usual_answers USING (requested_city)
)
SELECT * EXCLUDE (first_name),
       CASE WHEN city_name IS NOT NULL THEN nullif(first_name, requested_city) END AS same_as,
       CASE WHEN polls = 0 THEN 'never_polled'
            WHEN city_name IS NULL THEN 'unanswered'
            WHEN first_name <> requested_city THEN 'alias'
            WHEN entries > 1 THEN 'repeated'
            ELSE 'ok' END AS finding
FROM listed
