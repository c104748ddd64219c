-- 30-bin histogram of positive durations.
WITH v AS (SELECT CAST(duration AS DOUBLE) AS x FROM cleaned_data WHERE duration IS NOT NULL AND duration > 0),
st AS (SELECT MIN(x) AS m, MAX(x) AS mx FROM v),
b AS (
  SELECT CASE WHEN st.mx = st.m THEN 0 WHEN v.x >= st.mx THEN 29
              ELSE CAST((CAST(CAST(v.x AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) - CAST(CAST(st.m AS DECIMAL(28,10)) * 10000000000 AS HUGEINT)) * 30
                        // (CAST(CAST(st.mx AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) - CAST(CAST(st.m AS DECIMAL(28,10)) * 10000000000 AS HUGEINT)) AS INTEGER) END AS bin,
         st.m, st.mx
  FROM v, st
)
SELECT CAST(bin AS INTEGER) AS bin, m + bin * (mx - m) / 30 AS bin_lo, m + (bin + 1) * (mx - m) / 30 AS bin_hi, COUNT(*) AS count
FROM b GROUP BY bin, m, mx
