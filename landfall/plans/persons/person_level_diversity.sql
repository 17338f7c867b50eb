-- Each port's volume and concentration by entries and by distinct persons.
-- uses: entry_persons
WITH visits AS MATERIALIZED (
    SELECT port, origin,
           coalesce('number ' || person_id, 'file ' || insnum, 'row ' || row_number() OVER ()) AS person
    FROM entry_persons
    WHERE visa = 1 AND port IS NOT NULL AND age IS NOT NULL AND origin IS NOT NULL
      AND origin NOT IN (SELECT code FROM invalid_origins)
)
SELECT port, sum(n)::BIGINT AS n_entries, min(n_persons) AS n_persons,
       sum(pow(n, 2)) / pow(sum(n), 2) AS entry_diversity,
       sum(pow(persons, 2)) / pow(sum(persons), 2) AS person_diversity
FROM (SELECT port, count(*) AS n, count(DISTINCT person) AS persons FROM visits GROUP BY port, origin)
JOIN (SELECT port, count(DISTINCT person) AS n_persons FROM visits GROUP BY port) USING (port)
GROUP BY port
