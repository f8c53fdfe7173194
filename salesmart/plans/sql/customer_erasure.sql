-- Customers after those without an order since 2026 have lost their personal data.
WITH active AS (
    SELECT DISTINCT customer AS code FROM tborders
    WHERE orderdate >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND customer IS NOT NULL
),
marked AS (
    SELECT c.*, a.code IS NULL AS erased FROM tbcustomers c LEFT JOIN active a USING (code) WHERE c.code IS NOT NULL
)
SELECT code,
       CASE WHEN erased THEN '' ELSE COALESCE("Name", '') END AS name,
       CASE WHEN erased THEN '' ELSE COALESCE("Address", '') END AS address,
       CASE WHEN erased THEN '' ELSE COALESCE("Phone", '') END AS phone,
       CASE WHEN erased THEN '' ELSE COALESCE("Email", '') END AS email,
       CASE WHEN NOT erased THEN CAST("BirthDate" AS DATE) END AS birth_date,
       erased
FROM marked
