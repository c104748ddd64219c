-- Counts per class over right-closed bins of record position.
WITH st AS (SELECT COUNT(*) AS n, MIN(record_index) AS lo, MAX(record_index) AS hi, LEAST(40, GREATEST(10, COUNT(*) // 500)) AS b FROM cleaned_data)
SELECT CAST(CASE WHEN st.hi = st.lo THEN (st.b - 1) // 2
                 WHEN t.record_index = st.lo THEN 0
                 ELSE ((t.record_index - st.lo) * st.b + (st.hi - st.lo) - 1) // (st.hi - st.lo) - 1 END AS INTEGER) AS bin,
       t.class, COUNT(*) AS count
FROM cleaned_data t, st
WHERE t.class IS NOT NULL
GROUP BY 1, 2
