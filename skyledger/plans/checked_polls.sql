-- Every poll once, with its flattened fields and the reason why it can't be loaded, if any.
WITH polls AS (
    SELECT *, CASE WHEN http_status < 400 AND json_valid(body) THEN body END AS document
    FROM (SELECT DISTINCT * FROM api_polls)
),
fields(name, path, kind) AS (
    VALUES
        ('city_name', 'name', 'text'), ('country', 'sys.country', 'text'),
        ('latitude', 'coord.lat', 'number'), ('longitude', 'coord.lon', 'number'),
        ('timezone', 'timezone', 'whole'),
        ('temperature', 'main.temp', 'number'), ('feels_like', 'main.feels_like', 'number'),
        ('temp_min', 'main.temp_min', 'number'), ('temp_max', 'main.temp_max', 'number'),
        ('pressure', 'main.pressure', 'integer'),
        ('sea_level', 'main.sea_level', 'optional'), ('grnd_level', 'main.grnd_level', 'optional'),
        ('humidity', 'main.humidity', 'integer'), ('visibility', 'visibility', 'optional'),
        ('cloud_percentage', 'clouds.all', 'integer'),
        ('wind_speed', 'wind.speed', 'number'), ('wind_degree', 'wind.deg', 'integer'),
        ('weather_id', 'weather[0].id', 'integer'), ('weather_main', 'weather[0].main', 'text'),
        ('weather_description', 'weather[0].description', 'text'), ('weather_icon', 'weather[0].icon', 'text'),
        ('observation_time', 'dt', 'time'), ('sunrise', 'sys.sunrise', 'time'), ('sunset', 'sys.sunset', 'time')
),
members AS (
    SELECT poll_id, name, kind,
           json_type(document, '$.' || path) AS found,
           json_extract_string(document, '$.' || path) AS text,
           CASE WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(text AS DOUBLE) END AS number
    FROM polls, fields
    WHERE json_type(document) = 'OBJECT'
),
converted AS (
    SELECT *,
           CASE
               WHEN kind = 'text' THEN CASE WHEN found = 'VARCHAR' THEN text END
               WHEN kind = 'number' THEN CASE WHEN isfinite(number) THEN text END
               WHEN kind = 'time' AND NOT number BETWEEN -62135596800 AND 253402300799 THEN NULL
               WHEN kind IN ('whole', 'time') THEN CASE WHEN number = trunc(number) THEN try_cast(number AS BIGINT)::VARCHAR END
               WHEN kind = 'optional' AND found IS NULL THEN '0'
               WHEN found = 'BOOLEAN' THEN (text = 'true')::INT::VARCHAR
               WHEN found = 'VARCHAR' THEN
                   CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *') THEN try_cast(text AS BIGINT)::VARCHAR END
               ELSE try_cast(trunc(number) AS BIGINT)::VARCHAR
           END AS value
    FROM members
),
documents AS (
    SELECT poll_id,
           map(list(name), list(value)) AS v,
           bool_or(found IS NULL AND kind <> 'optional') AS incomplete,
           count(found) FILTER (name IN ('city_name', 'country')) = 2 AS named,
           string_agg(name, ',' ORDER BY name) FILTER (
               value IS NULL AND (found IS DISTINCT FROM 'NULL' OR kind IN ('integer', 'optional'))
           ) AS bad_columns
    FROM converted
    GROUP BY poll_id
)
SELECT poll_id, requested_city, run_hour, fetched_at, http_status, document, bad_columns,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN named IS NULL THEN 'not_json_object'
            WHEN incomplete THEN 'missing_field'
            WHEN bad_columns IS NOT NULL THEN 'bad_value' END AS reason,
       coalesce(named, false) AS archivable,
       v['city_name'] AS city_name, v['country'] AS country,
       v['latitude']::DOUBLE AS latitude, v['longitude']::DOUBLE AS longitude, v['timezone']::BIGINT AS timezone,
       v['temperature']::DOUBLE AS temperature, v['feels_like']::DOUBLE AS feels_like,
       v['temp_min']::DOUBLE AS temp_min, v['temp_max']::DOUBLE AS temp_max,
       v['pressure']::BIGINT AS pressure, v['sea_level']::BIGINT AS sea_level, v['grnd_level']::BIGINT AS grnd_level,
       v['humidity']::BIGINT AS humidity, v['visibility']::BIGINT AS visibility,
       v['cloud_percentage']::BIGINT AS cloud_percentage,
       v['wind_speed']::DOUBLE AS wind_speed, v['wind_degree']::BIGINT AS wind_degree,
       v['weather_id']::BIGINT AS weather_id, v['weather_main'] AS weather_main,
       v['weather_description'] AS weather_description, v['weather_icon'] AS weather_icon,
       to_timestamp(v['observation_time']::BIGINT) AS observation_time,
       to_timestamp(v['sunrise']::BIGINT) AS sunrise, to_timestamp(v['sunset']::BIGINT) AS sunset,
       fetched_at AS ingestion_timestamp
FROM polls LEFT JOIN documents USING (poll_id)
