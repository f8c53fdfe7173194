-- Customer emails that occur more than once, compared exactly.
SELECT "Email" AS unique_field, COUNT(*) AS n_records
FROM tbcustomers
WHERE "Email" IS NOT NULL
GROUP BY "Email"
HAVING COUNT(*) > 1
