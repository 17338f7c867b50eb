-- Arrival records with plain names and dates.
-- uses: arrival_values
SELECT
    cicid, i94yr AS year, i94mon AS month, i94port AS port, i94cit AS origin, i94bir AS age, gender,
    i94res AS residence, i94visa AS visa, i94addr AS destination, admnum, insnum,
    DATE '1960-01-01' + arrdate AS arrived_on,
    DATE '1960-01-01' + depdate AS departed_on,
    CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') AND dtadfile >= '0001'
         THEN try_strptime(dtadfile, '%Y%m%d')::DATE END AS filed_on
FROM arrival_values
