-- Nulls in every lake column; only gender may hold any.
-- uses: lake_completeness_report
SELECT table_name, column_name, n_rows - n_valid AS n_null,
       n_rows = n_valid OR column_name = 'gender' AS passed
FROM lake_completeness_report
