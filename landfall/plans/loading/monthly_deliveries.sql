-- The monthly files that each folder holds and lacks, by year.
WITH calendar AS (
    SELECT file_path, octet_length(content) AS length,
           regexp_extract(file_path, '(?s)^(.*)/i94_([a-z]{3})([0-9]{2})_sub[.]sas7bdat$',
                          ['folder', 'month', 'yy']) AS parts,
           [lower(strftime(make_date(2000, m, 1), '%b')) FOR m IN range(1, 13)] AS months
    FROM sas_files
), years AS (
    SELECT parts.folder, parts.yy, months, count(*) AS n_files, sum(length)::BIGINT AS n_bytes,
           list(parts.month) AS present
    FROM calendar
    WHERE list_contains(months, parts.month)
    GROUP BY ALL
)
SELECT folder, 2000 + yy::INTEGER AS year, n_files, n_bytes,
       coalesce(array_to_string(['i94_' || m || yy || '_sub.sas7bdat' FOR m IN months
                                 IF NOT list_contains(present, m)], ','), '') AS missing_files,
       n_files = 12 AS complete
FROM years
