-- Protocol by flag counts of anomalies, zero-filled.
WITH a AS (SELECT * FROM cleaned_data WHERE class = 'anomaly'),
p AS (SELECT DISTINCT protocol_type FROM a WHERE protocol_type IS NOT NULL),
f AS (SELECT DISTINCT flag FROM a WHERE flag IS NOT NULL),
c AS (SELECT protocol_type, flag, COUNT(*) AS n FROM a GROUP BY protocol_type, flag)
SELECT p.protocol_type, f.flag, COALESCE(c.n, 0) AS count FROM p CROSS JOIN f LEFT JOIN c ON c.protocol_type = p.protocol_type AND c.flag = f.flag
