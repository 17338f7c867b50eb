-- Implausible ages, impossible dates and late filings in each month.
-- uses: entries
SELECT year, month, count(*) AS n_rows,
       count(*) FILTER (age < 0 OR age > 110) AS n_odd_age,
       count(*) FILTER (departed_on < arrived_on) AS n_left_before_arrival,
       count(*) FILTER ((year(arrived_on) <> year)::INTEGER
                        + (month(arrived_on) <> month)::INTEGER > 0) AS n_other_month,
       count(*) - count(filed_on) AS n_no_filing_day,
       count(*) FILTER (filed_on - arrived_on > 7) AS n_filed_late
FROM entries
GROUP BY year, month
