-- Accounts that belong to one customer through shared emails, or names and phones.
WITH RECURSIVE
accounts AS (
    SELECT code,
           NULLIF(LOWER(TRIM("Email", ' ')), '') AS email,
           NULLIF(LOWER(TRIM("Name", ' ')), '') AS name,
           NULLIF(LOWER(TRIM("Phone", ' ')), '') AS phone
    FROM tbcustomers WHERE code IS NOT NULL
),
links AS (
    SELECT a.code, b.code AS other FROM accounts a JOIN accounts b ON b.email = a.email
    UNION
    SELECT a.code, b.code AS other FROM accounts a JOIN accounts b ON b.name = a.name AND b.phone = a.phone
),
reached AS (
    SELECT code, code AS other FROM accounts
    UNION
    SELECT r.code, l.other FROM reached r JOIN links l ON l.code = r.other
)
SELECT code, MIN(other) AS customer_code, COUNT(DISTINCT other) AS accounts
FROM reached
GROUP BY code
