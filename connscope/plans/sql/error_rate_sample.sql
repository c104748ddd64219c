-- Repeatable sample of 2000 anomalies.
SELECT record_index, serror_rate, rerror_rate, protocol_type FROM cleaned_data WHERE class = 'anomaly' ORDER BY md5('42:' || CAST(record_index AS VARCHAR)), record_index LIMIT 2000
