-- 25-bin histograms of source and destination bytes.
WITH v AS (SELECT CAST(src_bytes AS DOUBLE) AS x FROM cleaned_data WHERE src_bytes IS NOT NULL),
st AS (SELECT MIN(x) AS m, MAX(x) AS mx FROM v),
b AS (
  SELECT CASE WHEN st.mx = st.m THEN 0 WHEN v.x >= st.mx THEN 24
              ELSE CAST((CAST(CAST(v.x AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) - CAST(CAST(st.m AS DECIMAL(28,10)) * 10000000000 AS HUGEINT)) * 25
                        // (CAST(CAST(st.mx AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) - CAST(CAST(st.m AS DECIMAL(28,10)) * 10000000000 AS HUGEINT)) AS INTEGER) END AS bin,
         st.m, st.mx
  FROM v, st
)
SELECT 'src_bytes' AS column, CAST(bin AS INTEGER) AS bin, m + bin * (mx - m) / 25 AS bin_lo, m + (bin + 1) * (mx - m) / 25 AS bin_hi, COUNT(*) AS count
FROM b GROUP BY bin, m, mx
UNION ALL

SELECT * FROM (WITH v AS (SELECT CAST(dst_bytes AS DOUBLE) AS x FROM cleaned_data WHERE dst_bytes IS NOT NULL),
st AS (SELECT MIN(x) AS m, MAX(x) AS mx FROM v),
b AS (
  SELECT CASE WHEN st.mx = st.m THEN 0 WHEN v.x >= st.mx THEN 24
              ELSE CAST((CAST(CAST(v.x AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) - CAST(CAST(st.m AS DECIMAL(28,10)) * 10000000000 AS HUGEINT)) * 25
                        // (CAST(CAST(st.mx AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) - CAST(CAST(st.m AS DECIMAL(28,10)) * 10000000000 AS HUGEINT)) AS INTEGER) END AS bin,
         st.m, st.mx
  FROM v, st
)
SELECT 'dst_bytes' AS column, CAST(bin AS INTEGER) AS bin, m + bin * (mx - m) / 25 AS bin_lo, m + (bin + 1) * (mx - m) / 25 AS bin_hi, COUNT(*) AS count
FROM b GROUP BY bin, m, mx
)
