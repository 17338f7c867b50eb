-- The values that raw arrival records stand for, under their raw names.
SELECT
    try_cast(trunc(COLUMNS('^(cicid|admnum)$')) AS BIGINT) AS '\0',
    try_cast(trunc(COLUMNS('^i94(yr|mon|cit|res|mode|bir|visa)$')) AS INTEGER) AS '\0',
    nullif(COLUMNS('^(i94port|i94addr|dtadfile|occup|gender|insnum|airline)$'), '') AS '\0',
    CASE WHEN trunc(arrdate) BETWEEN -715509 AND 2936549 THEN trunc(arrdate)::INTEGER END AS arrdate,
    CASE WHEN trunc(depdate) BETWEEN -715509 AND 2936549 THEN trunc(depdate)::INTEGER END AS depdate
FROM arrivals
