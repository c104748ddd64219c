-- The whole cleaned table.
SELECT * FROM cleaned_data
