SELECT *
FROM (
    SELECT flight_date, flight_number, origin, destination, crs_dep_time,
           unnest([
               if([flight_year, flight_quarter, flight_month]
                      <> [year(flight_date), quarter(flight_date), month(flight_date)], 'period', NULL),
               if(cancelled <> 0 AND coalesce(cancellation_code, '') NOT IN ('A', 'B', 'C', 'D'),
                  'code_missing', NULL),
               if(cancelled = 0 AND cancellation_code IS NOT NULL, 'code_unexpected', NULL),
               if(abs(abs(crs_dep_time + dep_delay_min - dep_time) % 1440 - 720) < 718, 'clock', NULL),
               if(origin = destination, 'same_airport', NULL)
           ]) AS rule_name
    FROM ${stage_flights_full}
)
WHERE rule_name IS NOT NULL
