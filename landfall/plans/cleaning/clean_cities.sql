-- Complete city rows with their numbers converted.
SELECT
    city,
    state_code AS state,
    try_cast(regexp_extract(median_age, '^ *([+-]?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE) AS median_age,
    try_cast(regexp_extract(COLUMNS('population|born'), '^ *([+-]?[0-9]+) *$', 1) AS BIGINT),
    race,
    try_cast(regexp_extract(race_count, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS count
FROM cities
WHERE COLUMNS(* EXCLUDE (state_name, household_size)) <> ''
