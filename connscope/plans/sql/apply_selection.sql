-- The cleaned table under no filter.
SELECT * FROM cleaned_data
