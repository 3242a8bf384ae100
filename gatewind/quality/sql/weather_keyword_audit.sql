WITH staged AS (SELECT * FROM ${stage_weather_full}),
phrases AS (
    SELECT phrase,
           count(*) AS observations,
           translate(phrase, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           ['rain', 'snow', 'thunderstorm', 'drizzle', '(fog|mist)'] AS keywords
    FROM (
        SELECT icao_code, local_datetime, phenomena_observed AS phrase FROM staged
        UNION
        SELECT icao_code, local_datetime, phenomena_significant FROM staged
    )
    WHERE phrase IS NOT NULL
    GROUP BY phrase
)
SELECT phrase,
       observations,
       array_to_string([regexp_matches(phrase, word)::INT FOR word IN keywords], '') AS substring_flags,
       array_to_string([regexp_matches(lowered, '(^|[^a-z])' || word)::INT FOR word IN keywords], '') AS word_flags,
       substring_flags <> word_flags AS differs
FROM phrases
