-- Rows per duration bucket.
SELECT connection_category, COUNT(*) AS count FROM cleaned_data WHERE connection_category IS NOT NULL GROUP BY connection_category
