SELECT *, flights / sum(flights) OVER (PARTITION BY reporting_airline, year_month) AS share
FROM (
    SELECT report_airline AS reporting_airline,
           strftime(flight_scheduled_date, '%Y-%m') AS year_month,
           (flight_dep_actual_ts::DATE - flight_actual_date)::INT AS day_offset,
           count(*) AS flights
    FROM ${dds_flights_full}
    WHERE cancelled = 0 AND dep_delay_minutes IS NOT NULL
    GROUP BY ALL
)
