-- Product activity flags outside {0, 1}, with their counts.
SELECT active AS value_field, COUNT(*) AS n_records
FROM tbproducts
WHERE active IS NOT NULL AND active NOT IN (0, 1)
GROUP BY active
