-- The newest revision of each yearly city row, if it is complete, with its numbers converted.
SELECT
    survey_year AS year,
    city,
    state_code AS state,
    try_cast(regexp_extract(median_age, '^ *([+-]?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE) AS median_age,
    try_cast(regexp_extract(COLUMNS('population|born'), '^ *([+-]?[0-9]+) *$', 1) AS BIGINT),
    race,
    try_cast(regexp_extract(race_count, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS count,
    revision_id
FROM (
    SELECT * FROM city_years
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY survey_year, city, state_code, race)
)
WHERE COLUMNS(* EXCLUDE (revision_id, survey_year, published_at)) <> ''
