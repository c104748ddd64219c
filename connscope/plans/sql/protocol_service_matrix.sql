-- Protocol by top-10 service counts, zero-filled.
WITH top AS (SELECT service FROM cleaned_data WHERE service IS NOT NULL GROUP BY service ORDER BY COUNT(*) DESC, service LIMIT 10),
p AS (SELECT DISTINCT protocol_type FROM cleaned_data WHERE protocol_type IS NOT NULL AND service IN (SELECT service FROM top)),
c AS (SELECT protocol_type, service, COUNT(*) AS n FROM cleaned_data WHERE service IN (SELECT service FROM top) GROUP BY protocol_type, service)
SELECT p.protocol_type, top.service, COALESCE(c.n, 0) AS count FROM p CROSS JOIN top LEFT JOIN c ON c.protocol_type = p.protocol_type AND c.service = top.service
