WITH gaps AS (
    SELECT airport_dk,
           date_start AS gap_start,
           date_end AS gap_end,
           date_diff('minute', date_start, date_end) AS gap_minutes
    FROM ${weather_history}
    WHERE date_end <> TIMESTAMP '3000-01-01' AND gap_minutes > 360
)
SELECT gaps.*, count(flight_dep_scheduled_ts) AS stale_departures
FROM gaps
LEFT JOIN ${dds_flights_full} flight
    ON airport_origin_dk = airport_dk
    AND flight_dep_scheduled_ts > gap_start + INTERVAL 360 MINUTE
    AND flight_dep_scheduled_ts < gap_end
GROUP BY ALL
