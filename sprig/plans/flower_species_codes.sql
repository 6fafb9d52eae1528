-- Fixed codes of the exact class names; any other value gives NULL.
SELECT sample_id, species,
       CAST(CASE species WHEN 'Iris-alba' THEN 0 WHEN 'Iris-media' THEN 1 WHEN 'Iris-grandis' THEN 2 END AS INTEGER) AS species_code
FROM flower_samples
