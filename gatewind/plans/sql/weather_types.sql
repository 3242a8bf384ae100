-- All 64 weather types with their flags.
SELECT format('{:06b}', number) AS weather_type_dk,
       (number // 32 % 2)::SMALLINT AS cold,
       (number // 16 % 2)::SMALLINT AS rain,
       (number // 8 % 2)::SMALLINT AS snow,
       (number // 4 % 2)::SMALLINT AS thunderstorm,
       (number // 2 % 2)::SMALLINT AS drizzle,
       (number % 2)::SMALLINT AS fog_mist
FROM range(64) numbers(number)
