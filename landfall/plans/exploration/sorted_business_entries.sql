-- Business entries numbered in one total order.
-- uses: arrival_values
SELECT row_number() OVER (
           ORDER BY cicid NULLS FIRST, i94yr NULLS FIRST, i94port NULLS FIRST, i94mon NULLS FIRST,
                    i94cit NULLS FIRST, i94res NULLS FIRST, i94bir NULLS FIRST, gender NULLS FIRST
       ) AS position,
       cicid, i94yr, i94port, i94mon, i94cit, i94res, i94bir, gender
FROM arrival_values
WHERE i94visa = 1
