-- Rows per class.
SELECT class, COUNT(*) AS count FROM cleaned_data WHERE class IS NOT NULL GROUP BY class
