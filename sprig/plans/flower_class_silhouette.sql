-- Squared-distance silhouette of the complete specimens grouped by class code,
-- from per-class size, mean and total variance (no pairs of rows).
WITH c AS (
  SELECT CAST(CASE species WHEN 'Iris-alba' THEN 0 WHEN 'Iris-media' THEN 1 WHEN 'Iris-grandis' THEN 2 END AS INTEGER) AS k,
         CAST(sepal_length_cm AS DOUBLE) AS a, CAST(sepal_width_cm AS DOUBLE) AS b,
         CAST(petal_length_cm AS DOUBLE) AS p, CAST(petal_width_cm AS DOUBLE) AS q
  FROM flower_samples
  WHERE sepal_length_cm IS NOT NULL AND NOT isnan(sepal_length_cm)
    AND sepal_width_cm IS NOT NULL AND NOT isnan(sepal_width_cm)
    AND petal_length_cm IS NOT NULL AND NOT isnan(petal_length_cm)
    AND petal_width_cm IS NOT NULL AND NOT isnan(petal_width_cm)
), x AS (SELECT row_number() OVER () AS rid, * FROM c WHERE k IS NOT NULL),
st AS (
  SELECT k, count(*) AS n, avg(a) AS ma, avg(b) AS mb, avg(p) AS mp, avg(q) AS mq,
         var_pop(a) + var_pop(b) + var_pop(p) + var_pop(q) AS v
  FROM x GROUP BY k
), d AS (
  SELECT x.rid, x.k AS own, st.k AS other, st.n,
         (x.a - st.ma) ^ 2 + (x.b - st.mb) ^ 2 + (x.p - st.mp) ^ 2 + (x.q - st.mq) ^ 2 + st.v AS dist
  FROM x, st
), r AS (
  SELECT rid,
         max(CASE WHEN other = own THEN n END) AS n_own,
         max(CASE WHEN other = own THEN dist * n / nullif(n - 1, 0) END) AS a_val,
         min(CASE WHEN other <> own THEN dist END) AS b_val
  FROM d GROUP BY rid
)
SELECT CAST(count(*) AS BIGINT) AS n,
       avg(CASE WHEN n_own <= 1 THEN 0.0 ELSE (b_val - a_val) / greatest(a_val, b_val) END) AS silhouette
FROM r
