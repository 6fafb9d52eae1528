-- Distinct values per column, NULL and NaN excluded.
SELECT 'sample_id' AS column_name, CAST(count(DISTINCT sample_id) AS BIGINT) AS n_distinct FROM flower_samples
UNION ALL SELECT 'sepal_length_cm', CAST(count(DISTINCT CASE WHEN NOT isnan(sepal_length_cm) THEN sepal_length_cm + 0.0 END) AS BIGINT) FROM flower_samples
UNION ALL SELECT 'sepal_width_cm', CAST(count(DISTINCT CASE WHEN NOT isnan(sepal_width_cm) THEN sepal_width_cm + 0.0 END) AS BIGINT) FROM flower_samples
UNION ALL SELECT 'petal_length_cm', CAST(count(DISTINCT CASE WHEN NOT isnan(petal_length_cm) THEN petal_length_cm + 0.0 END) AS BIGINT) FROM flower_samples
UNION ALL SELECT 'petal_width_cm', CAST(count(DISTINCT CASE WHEN NOT isnan(petal_width_cm) THEN petal_width_cm + 0.0 END) AS BIGINT) FROM flower_samples
UNION ALL SELECT 'species', CAST(count(DISTINCT species) AS BIGINT) FROM flower_samples
