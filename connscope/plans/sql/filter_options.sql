-- Distinct non-null values of the six filter columns.
SELECT 'protocol_type' AS dimension, protocol_type AS value FROM cleaned_data WHERE protocol_type IS NOT NULL
UNION
SELECT 'service' AS dimension, service AS value FROM cleaned_data WHERE service IS NOT NULL
UNION
SELECT 'class' AS dimension, class AS value FROM cleaned_data WHERE class IS NOT NULL
UNION
SELECT 'threat_level' AS dimension, threat_level AS value FROM cleaned_data WHERE threat_level IS NOT NULL
UNION
SELECT 'traffic_category' AS dimension, traffic_category AS value FROM cleaned_data WHERE traffic_category IS NOT NULL
UNION
SELECT 'flag' AS dimension, flag AS value FROM cleaned_data WHERE flag IS NOT NULL
