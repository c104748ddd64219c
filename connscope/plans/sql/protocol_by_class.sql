-- Rows per protocol and class.
SELECT protocol_type, class, COUNT(*) AS count FROM cleaned_data WHERE protocol_type IS NOT NULL AND class IS NOT NULL GROUP BY protocol_type, class
