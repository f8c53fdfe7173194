-- Cleaned customers: text defaults to '', birth date taken as written.
SELECT code,
       COALESCE("Name", '') AS name,
       COALESCE("Address", '') AS address,
       COALESCE("Phone", '') AS phone,
       COALESCE("Email", '') AS email,
       CAST("BirthDate" AS DATE) AS birth_date,
       TIMESTAMP '2027-01-01 00:00:00' AS _ingested_at, TIMESTAMP '2027-01-02 00:00:00' AS _normalized_at
FROM tbcustomers
WHERE code IS NOT NULL
