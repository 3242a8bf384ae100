-- Every raw observation, with its parsed time and the list of its faulty columns.
WITH timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(local_datetime, ' *([0-9]{1,2}[-.:/ ]){2}[0-9]{4}([-.:/ ][0-9]{1,2}){2} *')
                THEN try_strptime(translate(trim(local_datetime, ' '), '-.:/', '    '), '%d %m %Y %H %M')
           END AS parsed_time
    FROM raw_weather
)
SELECT *,
       list_filter(
           [
               {'name': 'icao_code', 'text': icao_code, 'problem': if(icao_code IS NULL, 'missing', NULL)},
               {'name': 'local_datetime', 'text': local_datetime,
                'problem': if(year(parsed_time) > 0, NULL, 'malformed')},
               {'name': 'total_cloud_cover', 'text': total_cloud_cover,
                'problem': if(length(total_cloud_cover) > 200, 'too_long', NULL)}
           ]
           || list_transform(
               [
                   {'name': 'humidity', 'text': humidity},
                   {'name': 'wind_speed', 'text': wind_speed},
                   {'name': 'max_gust_speed', 'text': max_gust_speed}
               ],
               lambda cell: {
                   'name': cell.name,
                   'text': cell.text,
                   'problem': if(NOT regexp_full_match(cell.text, ' *[+-]?[0-9]{1,9} *'), 'malformed', NULL)
               }
           )
           || list_transform(
               [
                   {'name': 'air_temp', 'text': air_temp, 'bound': 100},
                   {'name': 'p0_station_lvl', 'text': p0_station_lvl, 'bound': 1000},
                   {'name': 'p_sea_lvl', 'text': p_sea_lvl, 'bound': 1000},
                   {'name': 'visibility', 'text': visibility, 'bound': 100},
                   {'name': 'dewpoint_temp', 'text': dewpoint_temp, 'bound': 100}
               ],
               lambda cell: {
                   'name': cell.name,
                   'text': cell.text,
                   'problem': CASE
                       WHEN NOT regexp_full_match(cell.text, ' *[+-]?[0-9]{1,6}([.][0-9]+)? *') THEN 'malformed'
                       WHEN abs(round(try_cast(cell.text AS DECIMAL(18, 10)), 1)) >= cell.bound THEN 'overflow'
                   END
               }
           ),
           lambda checked: checked.problem IS NOT NULL
       ) AS faults
FROM timed
