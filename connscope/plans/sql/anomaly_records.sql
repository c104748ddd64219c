-- Anomalies of the whole table.
SELECT * FROM cleaned_data WHERE class = 'anomaly'
