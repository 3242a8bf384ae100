WITH legs AS (
    SELECT flight.*,
           greatest(dep_delay_minutes, 0) AS late,
           if(flight_dep_scheduled_ts < date_end, weather_type_dk, NULL) AS kind
    FROM ${dds_flights_full} flight
    ASOF LEFT JOIN ${weather_history} weather
        ON airport_dk = airport_origin_dk AND flight_dep_scheduled_ts >= date_start
    WHERE cancelled = 0
),
timed AS (SELECT * FROM legs WHERE dep_delay_minutes IS NOT NULL),
overall AS (SELECT kind, avg(late) AS mean FROM timed GROUP BY kind),
steadied AS (
    SELECT airport_origin_dk, kind, (sum(late) + 50 * min(mean)) / (count(*) + 50) AS mean
    FROM timed JOIN overall USING (kind)
    GROUP BY airport_origin_dk, kind
),
shares AS (
    SELECT steadied.airport_origin_dk,
           steadied.kind,
           1 - coalesce(clear.mean, (SELECT mean FROM overall WHERE kind = '000000')) / steadied.mean AS share
    FROM steadied
    LEFT JOIN steadied clear ON clear.airport_origin_dk = steadied.airport_origin_dk AND clear.kind = '000000'
    WHERE steadied.mean > 0
),
linked AS (
    SELECT legs.*,
           greatest(share, 0) AS own_share,
           row_number() OVER rotation AS place,
           if(
               tail_number <> '' AND late >= 15 AND lag(late) OVER rotation >= 15
                   AND lag(airport_dest_dk) OVER rotation = airport_origin_dk
                   AND lag(flight_dep_scheduled_ts) OVER rotation + INTERVAL 12 HOUR >= flight_dep_scheduled_ts,
               least(late, lag(late) OVER rotation),
               0
           ) AS inherited
    FROM legs LEFT JOIN shares USING (airport_origin_dk, kind)
    WINDOW rotation AS (
        PARTITION BY tail_number
        ORDER BY flight_dep_scheduled_ts, flight_number_reporting_airline, origin_code, dest_code
    )
)
SELECT airport_origin_dk AS airport_dk,
       strftime(flight_dep_scheduled_ts, '%Y-%m') AS year_month,
       count(*) AS flights,
       sum(late) AS delay_minutes,
       sum((late - inherited) * own_share) AS direct_minutes,
       sum(inherited * chain_share) AS knock_on_minutes,
       coalesce(sum(weather_delay), 0) AS reported_minutes,
       direct_minutes + knock_on_minutes AS estimated_minutes,
       estimated_minutes - reported_minutes AS unreported_minutes
FROM (
    SELECT *,
           last_value(if(inherited = 0, own_share, NULL) IGNORE NULLS)
               OVER (PARTITION BY tail_number ORDER BY place) AS chain_share
    FROM linked
)
WHERE airport_origin_dk IS NOT NULL
GROUP BY airport_dk, year_month
