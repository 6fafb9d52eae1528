-- The four measurements of each complete specimen as one list of doubles.
SELECT sample_id,
       [CAST(sepal_length_cm AS DOUBLE), CAST(sepal_width_cm AS DOUBLE),
        CAST(petal_length_cm AS DOUBLE), CAST(petal_width_cm AS DOUBLE)] AS features
FROM flower_samples
WHERE sepal_length_cm IS NOT NULL AND NOT isnan(sepal_length_cm)
  AND sepal_width_cm IS NOT NULL AND NOT isnan(sepal_width_cm)
  AND petal_length_cm IS NOT NULL AND NOT isnan(petal_length_cm)
  AND petal_width_cm IS NOT NULL AND NOT isnan(petal_width_cm)
