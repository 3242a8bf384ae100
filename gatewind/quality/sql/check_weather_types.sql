SELECT icao_code, local_datetime, loaded_ts,
       fault.name AS column_name,
       fault.problem AS problem,
       fault.text AS raw_value
FROM (SELECT *, unnest(faults) AS fault FROM ${judged_weather})
