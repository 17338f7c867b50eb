-- Every airport with the second piece of its ISO region.
SELECT nullif(ident, '') AS ident, nullif(iata_code, '') AS iata_code,
       nullif(iso_region, '') AS iso_region, string_split(iso_region, '-')[2] AS region
FROM airports
