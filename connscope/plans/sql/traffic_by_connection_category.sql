-- Traffic per duration bucket.
SELECT connection_category, SUM(total_traffic) AS total_traffic FROM cleaned_data WHERE connection_category IS NOT NULL GROUP BY connection_category
