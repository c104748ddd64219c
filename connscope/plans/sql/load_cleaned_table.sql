-- The cleaned table as read back from storage: the same rows and columns.
SELECT * FROM cleaned_data
