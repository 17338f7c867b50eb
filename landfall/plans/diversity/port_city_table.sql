-- Port profiles linked to city profiles through airport rows.
-- uses: clean_airports, city_profile, port_profile
SELECT port, region, municipality, city_profile.*, port_profile.* EXCLUDE (port)
FROM clean_airports
JOIN city_profile ON state = region AND city = municipality
JOIN port_profile ON port = iata_code
