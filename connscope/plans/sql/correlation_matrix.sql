-- Pearson correlations of ten columns, null when undefined.
SELECT 'duration' AS x, 'duration' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(duration AS DOUBLE)) > 0 AND var_pop(CAST(duration AS DOUBLE)) > 0 THEN 1.0 END AS r FROM cleaned_data
UNION ALL
SELECT 'duration' AS x, 'src_bytes' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(duration AS DOUBLE)) > 0 AND var_pop(CAST(src_bytes AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(duration AS DOUBLE), CAST(src_bytes AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'duration' AS x, 'dst_bytes' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(duration AS DOUBLE)) > 0 AND var_pop(CAST(dst_bytes AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(duration AS DOUBLE), CAST(dst_bytes AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'duration' AS x, 'count' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(duration AS DOUBLE)) > 0 AND var_pop(CAST(count AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(duration AS DOUBLE), CAST(count AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'duration' AS x, 'srv_count' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(duration AS DOUBLE)) > 0 AND var_pop(CAST(srv_count AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(duration AS DOUBLE), CAST(srv_count AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'duration' AS x, 'serror_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(duration AS DOUBLE)) > 0 AND var_pop(CAST(serror_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(duration AS DOUBLE), CAST(serror_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'duration' AS x, 'rerror_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(duration AS DOUBLE)) > 0 AND var_pop(CAST(rerror_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(duration AS DOUBLE), CAST(rerror_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'duration' AS x, 'same_srv_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(duration AS DOUBLE)) > 0 AND var_pop(CAST(same_srv_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(duration AS DOUBLE), CAST(same_srv_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'duration' AS x, 'num_failed_logins' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(duration AS DOUBLE)) > 0 AND var_pop(CAST(num_failed_logins AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(duration AS DOUBLE), CAST(num_failed_logins AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'duration' AS x, 'risk_score' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(duration AS DOUBLE)) > 0 AND var_pop(CAST(risk_score AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(duration AS DOUBLE), CAST(risk_score AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'src_bytes' AS x, 'duration' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(src_bytes AS DOUBLE)) > 0 AND var_pop(CAST(duration AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(src_bytes AS DOUBLE), CAST(duration AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'src_bytes' AS x, 'src_bytes' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(src_bytes AS DOUBLE)) > 0 AND var_pop(CAST(src_bytes AS DOUBLE)) > 0 THEN 1.0 END AS r FROM cleaned_data
UNION ALL
SELECT 'src_bytes' AS x, 'dst_bytes' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(src_bytes AS DOUBLE)) > 0 AND var_pop(CAST(dst_bytes AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(src_bytes AS DOUBLE), CAST(dst_bytes AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'src_bytes' AS x, 'count' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(src_bytes AS DOUBLE)) > 0 AND var_pop(CAST(count AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(src_bytes AS DOUBLE), CAST(count AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'src_bytes' AS x, 'srv_count' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(src_bytes AS DOUBLE)) > 0 AND var_pop(CAST(srv_count AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(src_bytes AS DOUBLE), CAST(srv_count AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'src_bytes' AS x, 'serror_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(src_bytes AS DOUBLE)) > 0 AND var_pop(CAST(serror_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(src_bytes AS DOUBLE), CAST(serror_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'src_bytes' AS x, 'rerror_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(src_bytes AS DOUBLE)) > 0 AND var_pop(CAST(rerror_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(src_bytes AS DOUBLE), CAST(rerror_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'src_bytes' AS x, 'same_srv_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(src_bytes AS DOUBLE)) > 0 AND var_pop(CAST(same_srv_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(src_bytes AS DOUBLE), CAST(same_srv_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'src_bytes' AS x, 'num_failed_logins' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(src_bytes AS DOUBLE)) > 0 AND var_pop(CAST(num_failed_logins AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(src_bytes AS DOUBLE), CAST(num_failed_logins AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'src_bytes' AS x, 'risk_score' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(src_bytes AS DOUBLE)) > 0 AND var_pop(CAST(risk_score AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(src_bytes AS DOUBLE), CAST(risk_score AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'dst_bytes' AS x, 'duration' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(dst_bytes AS DOUBLE)) > 0 AND var_pop(CAST(duration AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(dst_bytes AS DOUBLE), CAST(duration AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'dst_bytes' AS x, 'src_bytes' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(dst_bytes AS DOUBLE)) > 0 AND var_pop(CAST(src_bytes AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(dst_bytes AS DOUBLE), CAST(src_bytes AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'dst_bytes' AS x, 'dst_bytes' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(dst_bytes AS DOUBLE)) > 0 AND var_pop(CAST(dst_bytes AS DOUBLE)) > 0 THEN 1.0 END AS r FROM cleaned_data
UNION ALL
SELECT 'dst_bytes' AS x, 'count' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(dst_bytes AS DOUBLE)) > 0 AND var_pop(CAST(count AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(dst_bytes AS DOUBLE), CAST(count AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'dst_bytes' AS x, 'srv_count' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(dst_bytes AS DOUBLE)) > 0 AND var_pop(CAST(srv_count AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(dst_bytes AS DOUBLE), CAST(srv_count AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'dst_bytes' AS x, 'serror_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(dst_bytes AS DOUBLE)) > 0 AND var_pop(CAST(serror_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(dst_bytes AS DOUBLE), CAST(serror_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'dst_bytes' AS x, 'rerror_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(dst_bytes AS DOUBLE)) > 0 AND var_pop(CAST(rerror_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(dst_bytes AS DOUBLE), CAST(rerror_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'dst_bytes' AS x, 'same_srv_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(dst_bytes AS DOUBLE)) > 0 AND var_pop(CAST(same_srv_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(dst_bytes AS DOUBLE), CAST(same_srv_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'dst_bytes' AS x, 'num_failed_logins' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(dst_bytes AS DOUBLE)) > 0 AND var_pop(CAST(num_failed_logins AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(dst_bytes AS DOUBLE), CAST(num_failed_logins AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'dst_bytes' AS x, 'risk_score' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(dst_bytes AS DOUBLE)) > 0 AND var_pop(CAST(risk_score AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(dst_bytes AS DOUBLE), CAST(risk_score AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'count' AS x, 'duration' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(count AS DOUBLE)) > 0 AND var_pop(CAST(duration AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(count AS DOUBLE), CAST(duration AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'count' AS x, 'src_bytes' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(count AS DOUBLE)) > 0 AND var_pop(CAST(src_bytes AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(count AS DOUBLE), CAST(src_bytes AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'count' AS x, 'dst_bytes' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(count AS DOUBLE)) > 0 AND var_pop(CAST(dst_bytes AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(count AS DOUBLE), CAST(dst_bytes AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'count' AS x, 'count' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(count AS DOUBLE)) > 0 AND var_pop(CAST(count AS DOUBLE)) > 0 THEN 1.0 END AS r FROM cleaned_data
UNION ALL
SELECT 'count' AS x, 'srv_count' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(count AS DOUBLE)) > 0 AND var_pop(CAST(srv_count AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(count AS DOUBLE), CAST(srv_count AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'count' AS x, 'serror_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(count AS DOUBLE)) > 0 AND var_pop(CAST(serror_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(count AS DOUBLE), CAST(serror_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'count' AS x, 'rerror_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(count AS DOUBLE)) > 0 AND var_pop(CAST(rerror_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(count AS DOUBLE), CAST(rerror_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'count' AS x, 'same_srv_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(count AS DOUBLE)) > 0 AND var_pop(CAST(same_srv_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(count AS DOUBLE), CAST(same_srv_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'count' AS x, 'num_failed_logins' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(count AS DOUBLE)) > 0 AND var_pop(CAST(num_failed_logins AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(count AS DOUBLE), CAST(num_failed_logins AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'count' AS x, 'risk_score' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(count AS DOUBLE)) > 0 AND var_pop(CAST(risk_score AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(count AS DOUBLE), CAST(risk_score AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'srv_count' AS x, 'duration' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(srv_count AS DOUBLE)) > 0 AND var_pop(CAST(duration AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(srv_count AS DOUBLE), CAST(duration AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'srv_count' AS x, 'src_bytes' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(srv_count AS DOUBLE)) > 0 AND var_pop(CAST(src_bytes AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(srv_count AS DOUBLE), CAST(src_bytes AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'srv_count' AS x, 'dst_bytes' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(srv_count AS DOUBLE)) > 0 AND var_pop(CAST(dst_bytes AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(srv_count AS DOUBLE), CAST(dst_bytes AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'srv_count' AS x, 'count' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(srv_count AS DOUBLE)) > 0 AND var_pop(CAST(count AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(srv_count AS DOUBLE), CAST(count AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'srv_count' AS x, 'srv_count' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(srv_count AS DOUBLE)) > 0 AND var_pop(CAST(srv_count AS DOUBLE)) > 0 THEN 1.0 END AS r FROM cleaned_data
UNION ALL
SELECT 'srv_count' AS x, 'serror_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(srv_count AS DOUBLE)) > 0 AND var_pop(CAST(serror_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(srv_count AS DOUBLE), CAST(serror_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'srv_count' AS x, 'rerror_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(srv_count AS DOUBLE)) > 0 AND var_pop(CAST(rerror_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(srv_count AS DOUBLE), CAST(rerror_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'srv_count' AS x, 'same_srv_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(srv_count AS DOUBLE)) > 0 AND var_pop(CAST(same_srv_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(srv_count AS DOUBLE), CAST(same_srv_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'srv_count' AS x, 'num_failed_logins' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(srv_count AS DOUBLE)) > 0 AND var_pop(CAST(num_failed_logins AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(srv_count AS DOUBLE), CAST(num_failed_logins AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'srv_count' AS x, 'risk_score' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(srv_count AS DOUBLE)) > 0 AND var_pop(CAST(risk_score AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(srv_count AS DOUBLE), CAST(risk_score AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'serror_rate' AS x, 'duration' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(serror_rate AS DOUBLE)) > 0 AND var_pop(CAST(duration AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(serror_rate AS DOUBLE), CAST(duration AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'serror_rate' AS x, 'src_bytes' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(serror_rate AS DOUBLE)) > 0 AND var_pop(CAST(src_bytes AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(serror_rate AS DOUBLE), CAST(src_bytes AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'serror_rate' AS x, 'dst_bytes' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(serror_rate AS DOUBLE)) > 0 AND var_pop(CAST(dst_bytes AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(serror_rate AS DOUBLE), CAST(dst_bytes AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'serror_rate' AS x, 'count' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(serror_rate AS DOUBLE)) > 0 AND var_pop(CAST(count AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(serror_rate AS DOUBLE), CAST(count AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'serror_rate' AS x, 'srv_count' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(serror_rate AS DOUBLE)) > 0 AND var_pop(CAST(srv_count AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(serror_rate AS DOUBLE), CAST(srv_count AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'serror_rate' AS x, 'serror_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(serror_rate AS DOUBLE)) > 0 AND var_pop(CAST(serror_rate AS DOUBLE)) > 0 THEN 1.0 END AS r FROM cleaned_data
UNION ALL
SELECT 'serror_rate' AS x, 'rerror_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(serror_rate AS DOUBLE)) > 0 AND var_pop(CAST(rerror_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(serror_rate AS DOUBLE), CAST(rerror_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'serror_rate' AS x, 'same_srv_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(serror_rate AS DOUBLE)) > 0 AND var_pop(CAST(same_srv_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(serror_rate AS DOUBLE), CAST(same_srv_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'serror_rate' AS x, 'num_failed_logins' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(serror_rate AS DOUBLE)) > 0 AND var_pop(CAST(num_failed_logins AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(serror_rate AS DOUBLE), CAST(num_failed_logins AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'serror_rate' AS x, 'risk_score' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(serror_rate AS DOUBLE)) > 0 AND var_pop(CAST(risk_score AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(serror_rate AS DOUBLE), CAST(risk_score AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'rerror_rate' AS x, 'duration' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(rerror_rate AS DOUBLE)) > 0 AND var_pop(CAST(duration AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(rerror_rate AS DOUBLE), CAST(duration AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'rerror_rate' AS x, 'src_bytes' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(rerror_rate AS DOUBLE)) > 0 AND var_pop(CAST(src_bytes AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(rerror_rate AS DOUBLE), CAST(src_bytes AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'rerror_rate' AS x, 'dst_bytes' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(rerror_rate AS DOUBLE)) > 0 AND var_pop(CAST(dst_bytes AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(rerror_rate AS DOUBLE), CAST(dst_bytes AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'rerror_rate' AS x, 'count' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(rerror_rate AS DOUBLE)) > 0 AND var_pop(CAST(count AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(rerror_rate AS DOUBLE), CAST(count AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'rerror_rate' AS x, 'srv_count' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(rerror_rate AS DOUBLE)) > 0 AND var_pop(CAST(srv_count AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(rerror_rate AS DOUBLE), CAST(srv_count AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'rerror_rate' AS x, 'serror_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(rerror_rate AS DOUBLE)) > 0 AND var_pop(CAST(serror_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(rerror_rate AS DOUBLE), CAST(serror_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'rerror_rate' AS x, 'rerror_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(rerror_rate AS DOUBLE)) > 0 AND var_pop(CAST(rerror_rate AS DOUBLE)) > 0 THEN 1.0 END AS r FROM cleaned_data
UNION ALL
SELECT 'rerror_rate' AS x, 'same_srv_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(rerror_rate AS DOUBLE)) > 0 AND var_pop(CAST(same_srv_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(rerror_rate AS DOUBLE), CAST(same_srv_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'rerror_rate' AS x, 'num_failed_logins' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(rerror_rate AS DOUBLE)) > 0 AND var_pop(CAST(num_failed_logins AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(rerror_rate AS DOUBLE), CAST(num_failed_logins AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'rerror_rate' AS x, 'risk_score' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(rerror_rate AS DOUBLE)) > 0 AND var_pop(CAST(risk_score AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(rerror_rate AS DOUBLE), CAST(risk_score AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'same_srv_rate' AS x, 'duration' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(same_srv_rate AS DOUBLE)) > 0 AND var_pop(CAST(duration AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(same_srv_rate AS DOUBLE), CAST(duration AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'same_srv_rate' AS x, 'src_bytes' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(same_srv_rate AS DOUBLE)) > 0 AND var_pop(CAST(src_bytes AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(same_srv_rate AS DOUBLE), CAST(src_bytes AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'same_srv_rate' AS x, 'dst_bytes' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(same_srv_rate AS DOUBLE)) > 0 AND var_pop(CAST(dst_bytes AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(same_srv_rate AS DOUBLE), CAST(dst_bytes AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'same_srv_rate' AS x, 'count' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(same_srv_rate AS DOUBLE)) > 0 AND var_pop(CAST(count AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(same_srv_rate AS DOUBLE), CAST(count AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'same_srv_rate' AS x, 'srv_count' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(same_srv_rate AS DOUBLE)) > 0 AND var_pop(CAST(srv_count AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(same_srv_rate AS DOUBLE), CAST(srv_count AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'same_srv_rate' AS x, 'serror_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(same_srv_rate AS DOUBLE)) > 0 AND var_pop(CAST(serror_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(same_srv_rate AS DOUBLE), CAST(serror_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'same_srv_rate' AS x, 'rerror_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(same_srv_rate AS DOUBLE)) > 0 AND var_pop(CAST(rerror_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(same_srv_rate AS DOUBLE), CAST(rerror_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'same_srv_rate' AS x, 'same_srv_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(same_srv_rate AS DOUBLE)) > 0 AND var_pop(CAST(same_srv_rate AS DOUBLE)) > 0 THEN 1.0 END AS r FROM cleaned_data
UNION ALL
SELECT 'same_srv_rate' AS x, 'num_failed_logins' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(same_srv_rate AS DOUBLE)) > 0 AND var_pop(CAST(num_failed_logins AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(same_srv_rate AS DOUBLE), CAST(num_failed_logins AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'same_srv_rate' AS x, 'risk_score' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(same_srv_rate AS DOUBLE)) > 0 AND var_pop(CAST(risk_score AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(same_srv_rate AS DOUBLE), CAST(risk_score AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'num_failed_logins' AS x, 'duration' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(num_failed_logins AS DOUBLE)) > 0 AND var_pop(CAST(duration AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(num_failed_logins AS DOUBLE), CAST(duration AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'num_failed_logins' AS x, 'src_bytes' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(num_failed_logins AS DOUBLE)) > 0 AND var_pop(CAST(src_bytes AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(num_failed_logins AS DOUBLE), CAST(src_bytes AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'num_failed_logins' AS x, 'dst_bytes' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(num_failed_logins AS DOUBLE)) > 0 AND var_pop(CAST(dst_bytes AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(num_failed_logins AS DOUBLE), CAST(dst_bytes AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'num_failed_logins' AS x, 'count' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(num_failed_logins AS DOUBLE)) > 0 AND var_pop(CAST(count AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(num_failed_logins AS DOUBLE), CAST(count AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'num_failed_logins' AS x, 'srv_count' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(num_failed_logins AS DOUBLE)) > 0 AND var_pop(CAST(srv_count AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(num_failed_logins AS DOUBLE), CAST(srv_count AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'num_failed_logins' AS x, 'serror_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(num_failed_logins AS DOUBLE)) > 0 AND var_pop(CAST(serror_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(num_failed_logins AS DOUBLE), CAST(serror_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'num_failed_logins' AS x, 'rerror_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(num_failed_logins AS DOUBLE)) > 0 AND var_pop(CAST(rerror_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(num_failed_logins AS DOUBLE), CAST(rerror_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'num_failed_logins' AS x, 'same_srv_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(num_failed_logins AS DOUBLE)) > 0 AND var_pop(CAST(same_srv_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(num_failed_logins AS DOUBLE), CAST(same_srv_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'num_failed_logins' AS x, 'num_failed_logins' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(num_failed_logins AS DOUBLE)) > 0 AND var_pop(CAST(num_failed_logins AS DOUBLE)) > 0 THEN 1.0 END AS r FROM cleaned_data
UNION ALL
SELECT 'num_failed_logins' AS x, 'risk_score' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(num_failed_logins AS DOUBLE)) > 0 AND var_pop(CAST(risk_score AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(num_failed_logins AS DOUBLE), CAST(risk_score AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'risk_score' AS x, 'duration' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(risk_score AS DOUBLE)) > 0 AND var_pop(CAST(duration AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(risk_score AS DOUBLE), CAST(duration AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'risk_score' AS x, 'src_bytes' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(risk_score AS DOUBLE)) > 0 AND var_pop(CAST(src_bytes AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(risk_score AS DOUBLE), CAST(src_bytes AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'risk_score' AS x, 'dst_bytes' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(risk_score AS DOUBLE)) > 0 AND var_pop(CAST(dst_bytes AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(risk_score AS DOUBLE), CAST(dst_bytes AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'risk_score' AS x, 'count' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(risk_score AS DOUBLE)) > 0 AND var_pop(CAST(count AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(risk_score AS DOUBLE), CAST(count AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'risk_score' AS x, 'srv_count' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(risk_score AS DOUBLE)) > 0 AND var_pop(CAST(srv_count AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(risk_score AS DOUBLE), CAST(srv_count AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'risk_score' AS x, 'serror_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(risk_score AS DOUBLE)) > 0 AND var_pop(CAST(serror_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(risk_score AS DOUBLE), CAST(serror_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'risk_score' AS x, 'rerror_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(risk_score AS DOUBLE)) > 0 AND var_pop(CAST(rerror_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(risk_score AS DOUBLE), CAST(rerror_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'risk_score' AS x, 'same_srv_rate' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(risk_score AS DOUBLE)) > 0 AND var_pop(CAST(same_srv_rate AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(risk_score AS DOUBLE), CAST(same_srv_rate AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'risk_score' AS x, 'num_failed_logins' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(risk_score AS DOUBLE)) > 0 AND var_pop(CAST(num_failed_logins AS DOUBLE)) > 0 THEN GREATEST(-1.0, LEAST(1.0, corr(CAST(risk_score AS DOUBLE), CAST(num_failed_logins AS DOUBLE)))) END AS r FROM cleaned_data
UNION ALL
SELECT 'risk_score' AS x, 'risk_score' AS y, CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(risk_score AS DOUBLE)) > 0 AND var_pop(CAST(risk_score AS DOUBLE)) > 0 THEN 1.0 END AS r FROM cleaned_data
