-- Failed logins and connections per service, with rare indicators spared from capping.
SELECT service,
       SUM(num_failed_logins) AS total_failed_logins,
       COUNT(*) AS connection_count
FROM cleaned_data_skip_zero_iqr
WHERE num_failed_logins > 0
GROUP BY service
ORDER BY total_failed_logins DESC, service ASC NULLS FIRST
