-- Every delivered line but the headers, with its fields and its first problem, if any.
WITH layouts AS (
    SELECT 'flights' AS feed,
           ',' AS separator,
           ['flight_year', 'flight_quarter', 'flight_month', 'flight_date', 'reporting_airline',
            'tail_number', 'flight_number', 'origin', 'destination', 'crs_dep_time', 'dep_time',
            'dep_delay_min', 'cancelled', 'cancellation_code', 'air_time', 'distance',
            'weather_delay'] AS names,
           [1, 2, 3, 4, 5, 7, 8, 9, 10, 13, 16] AS required,
           [5, 5, 5, 30, 5, 10, 10, 5, 5, 15, 15, 10, NULL, 1, 10, 10, 10] AS limits
    UNION ALL
    SELECT 'weather',
           ';',
           ['local_datetime', 'air_temp', 'p0_station_lvl', 'p_sea_lvl', 'humidity', 'wind_direction',
            'wind_speed', 'max_gust_speed', 'phenomena_observed', 'phenomena_significant',
            'total_cloud_cover', 'visibility', 'dewpoint_temp'],
           [1, 2, 3, 4, 5, 11, 12],
           [25, 10, 10, 10, 5, 100, 5, 10, 50, 50, 1000, 10, 10]
),
delivered AS (
    SELECT 'flights' AS feed, * FROM flight_csv
    UNION ALL BY NAME
    SELECT 'weather' AS feed, * FROM weather_csv
),
split AS (
    SELECT *,
           regexp_extract_all(
               line_text || separator, '("(?:[^"]|"")*"|[^"' || separator || ']*)' || separator, 1
           ) AS written,
           list_transform(
               written, lambda cell: if(cell[1] = '"', replace(cell[2:-2], '""', '"'), nullif(cell, ''))
           ) AS cells
    FROM delivered JOIN layouts USING (feed)
    WHERE line_no <> 1
),
measured AS (
    SELECT *,
           len(written) = len(names)
               AND list_sum(list_transform(written, lambda cell: length(cell) + 1)) = length(line_text) + 1
               AND NOT regexp_matches(line_text, '[\r\n]') AS shapely,
           list_filter(required, lambda place: cells[place] IS NULL)[1] AS missing,
           list_filter(range(1, len(names) + 1), lambda place: length(cells[place]) > limits[place])[1] AS oversized
    FROM split
)
SELECT feed, file_name, line_no,
       CASE WHEN NOT shapely THEN 'shape'
            WHEN missing IS NOT NULL THEN 'missing'
            WHEN oversized IS NOT NULL THEN 'too_long'
            WHEN feed = 'flights' AND NOT regexp_full_match(cells[13], ' *[+-]?[0-9]{1,6}([.][0-9]+)? *')
                THEN 'not_number'
       END AS problem,
       CASE problem WHEN 'missing' THEN names[missing]
                    WHEN 'too_long' THEN names[oversized]
                    WHEN 'not_number' THEN 'cancelled'
       END AS column_name,
       line_text, cells, icao_code, loaded_ts
FROM measured
