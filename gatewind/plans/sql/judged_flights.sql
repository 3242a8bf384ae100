-- Every raw flight, with its parsed date and the list of its faulty columns.
WITH dated AS (
    SELECT *,
           try_strptime(
               regexp_extract(trim(flight_date, ' '), '(?s)^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( .*)?$', 1),
               '%m/%d/%Y'
           )::DATE AS parsed_date
    FROM raw_flights
)
SELECT *,
       ' *[+-]?[0-9]{1,9} *' AS whole,
       ' *[+-]?[0-9]{1,6}([.][0-9]+)? *' AS number,
       ' *([01][0-9][0-5][0-9]|2[0-3][0-5][0-9]|2400) *' AS clock,
       list_filter(
           [
               {'name': 'flight_year', 'text': flight_year, 'ok': regexp_full_match(flight_year, whole)},
               {'name': 'flight_quarter', 'text': flight_quarter, 'ok': regexp_full_match(flight_quarter, whole)},
               {'name': 'flight_month', 'text': flight_month, 'ok': regexp_full_match(flight_month, whole)},
               {'name': 'flight_date', 'text': flight_date, 'ok': coalesce(year(parsed_date) > 0, false)},
               {'name': 'crs_dep_time', 'text': crs_dep_time, 'ok': regexp_full_match(crs_dep_time, clock)},
               {'name': 'dep_time', 'text': dep_time, 'ok': regexp_full_match(dep_time, clock)},
               {'name': 'dep_delay_min', 'text': dep_delay_min, 'ok': regexp_full_match(dep_delay_min, number)},
               {'name': 'cancelled', 'text': NULL, 'ok': NOT isnan(cancelled) AND abs(cancelled) <= 32767},
               {'name': 'air_time', 'text': air_time, 'ok': regexp_full_match(air_time, number)},
               {'name': 'distance', 'text': distance, 'ok': regexp_full_match(distance, number)},
               {'name': 'weather_delay', 'text': weather_delay, 'ok': regexp_full_match(weather_delay, number)}
           ],
           lambda checked: NOT checked.ok
       ) AS faults
FROM dated
