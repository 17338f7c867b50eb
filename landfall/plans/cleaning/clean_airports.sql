-- Airports with a code, a region and a town.
SELECT iata_code, string_split(iso_region, '-')[2] AS region, municipality
FROM airports
WHERE iata_code <> '' AND municipality <> '' AND contains(iso_region, '-')
