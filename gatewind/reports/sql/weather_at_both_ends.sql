SELECT flight_dep_scheduled_ts, flight_number_reporting_airline, origin_code, dest_code,
       if(count(*) = 2, 'both', min(side)) AS airport_role,
       airport_dk, date_start, weather_type_dk, t, max_gws, w_speed
FROM (
    SELECT *, unnest([airport_origin_dk, airport_dest_dk]) AS end_dk, unnest(['origin', 'destination']) AS side
    FROM ${dds_flights_full}
) ends
ASOF JOIN ${weather_history} weather ON end_dk = airport_dk AND flight_dep_scheduled_ts >= date_start
WHERE flight_dep_scheduled_ts < date_end
GROUP BY ALL
