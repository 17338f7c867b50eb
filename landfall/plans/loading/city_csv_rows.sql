-- The lines of the delivered city files under the lake's column names.
-- uses: csv_records
SELECT file_path,
       fields[list_position(headers, 'City')] AS city,
       fields[list_position(headers, 'State Code')] AS state,
       fields[list_position(headers, 'Median Age')] AS median_age,
       fields[list_position(headers, 'Male Population')] AS male_population,
       fields[list_position(headers, 'Female Population')] AS female_population,
       fields[list_position(headers, 'Total Population')] AS total_population,
       fields[list_position(headers, 'Foreign-born')] AS foreign_born,
       fields[list_position(headers, 'Race')] AS race,
       fields[list_position(headers, 'Count')] AS count
FROM csv_records
WHERE file_name = 'us-cities-demographics.csv'
