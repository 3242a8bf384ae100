WITH routes AS (
    SELECT year_month, airport_origin_dk, airport_destination_dk,
           count(*) AS delayed_flights,
           sum(delay)::BIGINT AS delay_minutes
    FROM ${timed_departures}
    WHERE delay > 0
    GROUP BY ALL
)
SELECT year_month,
       row_number() OVER (
           PARTITION BY year_month ORDER BY delay_minutes DESC, airport_origin_dk, airport_destination_dk
       )::INT AS route_rank,
       airport_origin_dk,
       airport_destination_dk,
       leaving.src_iata_id AS origin_code,
       landing.src_iata_id AS dest_code,
       delayed_flights,
       delay_minutes,
       delay_minutes / sum(delay_minutes) OVER (PARTITION BY year_month) AS month_share
FROM routes
LEFT JOIN airports leaving ON leaving.dwh_dk = airport_origin_dk
LEFT JOIN airports landing ON landing.dwh_dk = airport_destination_dk
QUALIFY route_rank <= 10
