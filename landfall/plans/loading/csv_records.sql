-- The data lines of the delivered CSV files, each as a list of fields beside its file's headers.
WITH lines AS (
    SELECT file_path, string_split(file_path, '/')[-1] AS file_name,
           if(file_name = 'us-cities-demographics.csv', ';', ',') AS separator,
           list_filter(regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
                       lambda line: line <> '') AS texts
    FROM csv_files
), parsed AS (
    SELECT file_path, file_name, list_transform(texts, lambda line: list_transform(
        regexp_extract_all(separator || line,
                           separator || '("(?:[^"]|"")*"|[^' || separator || ']*)', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    )) AS records
    FROM lines
)
SELECT file_path, file_name, records[1] AS headers, unnest(records[2:]) AS fields FROM parsed
