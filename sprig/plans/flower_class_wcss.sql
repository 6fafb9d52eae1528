-- Within-class sum of squared distances to the class mean, per class code and in total.
WITH c AS (
  SELECT CAST(CASE species WHEN 'Iris-alba' THEN 0 WHEN 'Iris-media' THEN 1 WHEN 'Iris-grandis' THEN 2 END AS INTEGER) AS species_code,
         CAST(sepal_length_cm AS DOUBLE) AS a, CAST(sepal_width_cm AS DOUBLE) AS b,
         CAST(petal_length_cm AS DOUBLE) AS p, CAST(petal_width_cm AS DOUBLE) AS q
  FROM flower_samples
  WHERE sepal_length_cm IS NOT NULL AND NOT isnan(sepal_length_cm)
    AND sepal_width_cm IS NOT NULL AND NOT isnan(sepal_width_cm)
    AND petal_length_cm IS NOT NULL AND NOT isnan(petal_length_cm)
    AND petal_width_cm IS NOT NULL AND NOT isnan(petal_width_cm)
), per AS (
  SELECT species_code, CAST(count(*) AS BIGINT) AS n,
         count(*) * (var_pop(a) + var_pop(b) + var_pop(p) + var_pop(q)) AS wcss
  FROM c WHERE species_code IS NOT NULL GROUP BY species_code
)
SELECT species_code, n, wcss FROM per
UNION ALL SELECT NULL, CAST(sum(n) AS BIGINT), sum(wcss) FROM per
