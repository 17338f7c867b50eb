-- The lines of the delivered airport files.
-- uses: csv_records
SELECT file_path,
       fields[list_position(headers, 'ident')] AS ident,
       fields[list_position(headers, 'airport_type')] AS airport_type,
       fields[list_position(headers, 'airport_name')] AS airport_name,
       fields[list_position(headers, 'elevation_ft')] AS elevation_ft,
       fields[list_position(headers, 'iso_country')] AS iso_country,
       fields[list_position(headers, 'iso_region')] AS iso_region,
       fields[list_position(headers, 'municipality')] AS municipality,
       fields[list_position(headers, 'iata_code')] AS iata_code,
       fields[list_position(headers, 'coordinates')] AS coordinates
FROM csv_records
WHERE file_name = 'airport-codes_csv.csv'
