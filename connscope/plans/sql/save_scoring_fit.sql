-- Cap bounds of every numeric column, and the cut points of the traffic bands.
SELECT "column", lo AS low, hi AS high FROM fitted_bounds
UNION ALL
SELECT 'total_traffic', quantile_cont(total_traffic, 0.33), quantile_cont(total_traffic, 0.66) FROM cleaned_data
