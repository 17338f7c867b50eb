-- City and airport rows that cleaning drops, with the values they lack.
SELECT *
FROM (
    SELECT 'cities', nullif(city, ''), nullif(state_code, ''),
           concat_ws(',', if(city <> '', NULL, 'city'), if(state_code <> '', NULL, 'state'),
                     if(median_age <> '', NULL, 'median_age'),
                     if(male_population <> '', NULL, 'male_population'),
                     if(female_population <> '', NULL, 'female_population'),
                     if(total_population <> '', NULL, 'total_population'),
                     if(foreign_born <> '', NULL, 'foreign_born'), if(race <> '', NULL, 'race'),
                     if(race_count <> '', NULL, 'count'))
    FROM cities
    UNION ALL
    SELECT 'airports', nullif(ident, ''), nullif(iso_region, ''),
           concat_ws(',', if(iata_code <> '', NULL, 'iata_code'),
                     if(contains(iso_region, '-'), NULL, 'region'),
                     if(municipality <> '', NULL, 'municipality'))
    FROM airports
) checked (table_name, label, area, missing_columns)
WHERE missing_columns <> ''
