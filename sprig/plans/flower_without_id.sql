-- The flower table without its specimen id.
SELECT sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, species FROM flower_samples
