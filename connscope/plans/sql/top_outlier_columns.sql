-- The twelve columns with the most outliers.
SELECT "column", outliers, CAST(row_number() OVER (ORDER BY outliers DESC, "column" ASC) AS INTEGER) AS rank FROM outlier_totals WHERE outliers > 0 ORDER BY outliers DESC, "column" ASC LIMIT 12
