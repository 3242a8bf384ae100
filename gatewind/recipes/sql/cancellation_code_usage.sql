SELECT cancellation_code, reason, count(flight_number) AS flights
FROM ${cancellation_reasons}
LEFT JOIN mart_departures USING (cancellation_code)
GROUP BY ALL
