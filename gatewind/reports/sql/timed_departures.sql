-- The fact rows with their month and, for flights that left, their delay.
SELECT *,
       strftime(flight_scheduled_ts, '%Y-%m') AS year_month,
       if(cancelled = 0, dep_delay_min, NULL) AS delay
FROM mart_departures
