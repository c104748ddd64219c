-- Total traffic, its band and the two cut points.
SELECT rec_id, total_traffic, traffic_category, c33, c66 FROM cleaned_data, (SELECT quantile_cont(total_traffic, 0.33) AS c33, quantile_cont(total_traffic, 0.66) AS c66 FROM cleaned_data) cuts
