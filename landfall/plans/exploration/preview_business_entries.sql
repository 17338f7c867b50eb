-- The first page of the sorted business entries.
-- uses: sorted_business_entries
SELECT * EXCLUDE (position) FROM sorted_business_entries WHERE position <= 20
