-- Five-number summaries of bytes and duration.
SELECT 'src_bytes' AS column, CAST(MIN(src_bytes) AS DOUBLE) AS min, quantile_cont(CAST(src_bytes AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(src_bytes AS DOUBLE), 0.5) AS median, quantile_cont(CAST(src_bytes AS DOUBLE), 0.75) AS q3, CAST(MAX(src_bytes) AS DOUBLE) AS max FROM cleaned_data
UNION ALL
SELECT 'dst_bytes' AS column, CAST(MIN(dst_bytes) AS DOUBLE) AS min, quantile_cont(CAST(dst_bytes AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_bytes AS DOUBLE), 0.5) AS median, quantile_cont(CAST(dst_bytes AS DOUBLE), 0.75) AS q3, CAST(MAX(dst_bytes) AS DOUBLE) AS max FROM cleaned_data
UNION ALL
SELECT 'duration' AS column, CAST(MIN(duration) AS DOUBLE) AS min, quantile_cont(CAST(duration AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(duration AS DOUBLE), 0.5) AS median, quantile_cont(CAST(duration AS DOUBLE), 0.75) AS q3, CAST(MAX(duration) AS DOUBLE) AS max FROM cleaned_data
