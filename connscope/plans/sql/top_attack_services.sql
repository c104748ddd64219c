-- The ten most attacked services.
SELECT service, COUNT(*) AS attack_count, CAST(row_number() OVER (ORDER BY COUNT(*) DESC, service ASC) AS INTEGER) AS rank FROM cleaned_data WHERE service IS NOT NULL AND class = 'anomaly' GROUP BY service ORDER BY attack_count DESC, service ASC LIMIT 10
