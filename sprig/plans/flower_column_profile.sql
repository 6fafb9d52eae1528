-- Per column: position, type, distinct non-missing values, whether any value is missing.
SELECT 1 AS col_no, 'sample_id' AS column_name, 'bigint' AS data_type,
       CAST(count(DISTINCT sample_id) AS BIGINT) AS n_distinct, bool_or(sample_id IS NULL) AS has_missing FROM flower_samples
UNION ALL SELECT 2, 'sepal_length_cm', 'float', CAST(count(DISTINCT CASE WHEN NOT isnan(sepal_length_cm) THEN sepal_length_cm + 0.0 END) AS BIGINT),
       bool_or(sepal_length_cm IS NULL OR isnan(sepal_length_cm)) FROM flower_samples
UNION ALL SELECT 3, 'sepal_width_cm', 'float', CAST(count(DISTINCT CASE WHEN NOT isnan(sepal_width_cm) THEN sepal_width_cm + 0.0 END) AS BIGINT),
       bool_or(sepal_width_cm IS NULL OR isnan(sepal_width_cm)) FROM flower_samples
UNION ALL SELECT 4, 'petal_length_cm', 'float', CAST(count(DISTINCT CASE WHEN NOT isnan(petal_length_cm) THEN petal_length_cm + 0.0 END) AS BIGINT),
       bool_or(petal_length_cm IS NULL OR isnan(petal_length_cm)) FROM flower_samples
UNION ALL SELECT 5, 'petal_width_cm', 'float', CAST(count(DISTINCT CASE WHEN NOT isnan(petal_width_cm) THEN petal_width_cm + 0.0 END) AS BIGINT),
       bool_or(petal_width_cm IS NULL OR isnan(petal_width_cm)) FROM flower_samples
UNION ALL SELECT 6, 'species', 'string', CAST(count(DISTINCT species) AS BIGINT), bool_or(species IS NULL) FROM flower_samples
