-- Each usable admission number with its person's lowest number, numbers and entries.
-- uses: entry_persons
SELECT DISTINCT admnum, person_id, n_admissions, n_entries
FROM entry_persons
JOIN (
    SELECT person_id, count(DISTINCT nullif(admnum, 0)) AS n_admissions, count(*) AS n_entries
    FROM entry_persons
    GROUP BY person_id
) USING (person_id)
WHERE admnum <> 0
