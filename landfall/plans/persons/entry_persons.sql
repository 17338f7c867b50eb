-- Every entry with the lowest admission number that it reaches through shared numbers.
-- uses: entries
WITH RECURSIVE pairs AS (
    SELECT DISTINCT admnum, insnum FROM entries WHERE admnum <> 0
), reached (admnum, source) AS (
    SELECT admnum, admnum FROM pairs
    UNION
    SELECT onward.admnum, source
    FROM reached JOIN pairs USING (admnum) JOIN pairs onward ON onward.insnum = pairs.insnum
    WHERE source < onward.admnum
), by_admission AS (
    SELECT admnum, min(source) AS lowest FROM reached GROUP BY admnum
), by_file AS (
    SELECT DISTINCT insnum, lowest FROM pairs JOIN by_admission USING (admnum)
)
SELECT entries.*, coalesce(by_admission.lowest, by_file.lowest) AS person_id
FROM entries LEFT JOIN by_admission USING (admnum) LEFT JOIN by_file USING (insnum)
