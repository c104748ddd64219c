-- The ten services carrying the most traffic.
SELECT service, SUM(total_traffic) AS total_traffic, CAST(row_number() OVER (ORDER BY SUM(total_traffic) DESC, service ASC) AS INTEGER) AS rank FROM cleaned_data WHERE service IS NOT NULL GROUP BY service ORDER BY total_traffic DESC, service ASC LIMIT 10
