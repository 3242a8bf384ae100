SELECT flight_scheduled_ts AS flight_dep_scheduled_ts,
       flight_number AS flight_number_reporting_airline,
       airline AS report_airline,
       dep_delay_min AS dep_delay_minutes,
       'mart' AS layer
FROM mart_departures
