SELECT icao_code, local_datetime, phenomena_observed, phenomena_significant,
       contains(phrases, 'rain')::SMALLINT AS rain,
       contains(phrases, 'snow')::SMALLINT AS snow,
       contains(phrases, 'thunderstorm')::SMALLINT AS thunderstorm,
       contains(phrases, 'drizzle')::SMALLINT AS drizzle,
       regexp_matches(phrases, 'fog|mist')::SMALLINT AS fog_mist
FROM (SELECT *, concat_ws('|', phenomena_observed, phenomena_significant) AS phrases FROM raw_weather)
