SELECT strftime(flight_scheduled_ts, '%m') AS flight_month, count(*) AS flights
FROM mart_departures
GROUP BY ALL
