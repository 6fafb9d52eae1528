-- Each measurement of the complete specimens divided by its sample standard deviation.
WITH c AS (
  SELECT sample_id,
         CAST(sepal_length_cm AS DOUBLE) AS a, CAST(sepal_width_cm AS DOUBLE) AS b,
         CAST(petal_length_cm AS DOUBLE) AS p, CAST(petal_width_cm AS DOUBLE) AS q
  FROM flower_samples
  WHERE sepal_length_cm IS NOT NULL AND NOT isnan(sepal_length_cm)
    AND sepal_width_cm IS NOT NULL AND NOT isnan(sepal_width_cm)
    AND petal_length_cm IS NOT NULL AND NOT isnan(petal_length_cm)
    AND petal_width_cm IS NOT NULL AND NOT isnan(petal_width_cm)
), s AS (
  SELECT stddev_samp(a) AS sa, stddev_samp(b) AS sb, stddev_samp(p) AS sp, stddev_samp(q) AS sq FROM c
)
SELECT sample_id,
       CASE WHEN sa > 0 THEN a / sa ELSE 0.0 END AS sepal_length_cm,
       CASE WHEN sb > 0 THEN b / sb ELSE 0.0 END AS sepal_width_cm,
       CASE WHEN sp > 0 THEN p / sp ELSE 0.0 END AS petal_length_cm,
       CASE WHEN sq > 0 THEN q / sq ELSE 0.0 END AS petal_width_cm
FROM c, s
