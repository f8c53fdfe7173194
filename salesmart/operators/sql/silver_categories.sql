-- Cleaned categories: NULL description becomes '', rows with a key kept.
SELECT code, COALESCE(description, '') AS description, TIMESTAMP '2027-01-01 00:00:00' AS _ingested_at, TIMESTAMP '2027-01-02 00:00:00' AS _normalized_at
FROM tbcategories
WHERE code IS NOT NULL
