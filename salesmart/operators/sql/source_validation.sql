-- The 15 source schema rules with their offending row counts.
WITH dup AS (
    SELECT 'tbcategories' AS t, COUNT(*) AS n FROM tbcategories WHERE code IN (SELECT code FROM tbcategories GROUP BY code HAVING COUNT(*) > 1)
    UNION ALL SELECT 'tbcustomers', COUNT(*) FROM tbcustomers WHERE code IN (SELECT code FROM tbcustomers GROUP BY code HAVING COUNT(*) > 1)
    UNION ALL SELECT 'tbproducts', COUNT(*) FROM tbproducts WHERE code IN (SELECT code FROM tbproducts GROUP BY code HAVING COUNT(*) > 1)
    UNION ALL SELECT 'tborders', COUNT(*) FROM tborders WHERE code IN (SELECT code FROM tborders GROUP BY code HAVING COUNT(*) > 1)
)
SELECT 'tbcategories' AS table_name, 'code' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE code IS NULL) AS failures FROM tbcategories
UNION ALL SELECT 'tbcustomers', 'code', 'not_null', COUNT(*) FILTER (WHERE code IS NULL) FROM tbcustomers
UNION ALL SELECT 'tbproducts', 'code', 'not_null', COUNT(*) FILTER (WHERE code IS NULL) FROM tbproducts
UNION ALL SELECT 'tborders', 'code', 'not_null', COUNT(*) FILTER (WHERE code IS NULL) FROM tborders
UNION ALL SELECT 'tborders', 'orderdate', 'not_null', COUNT(*) FILTER (WHERE orderdate IS NULL) FROM tborders
UNION ALL SELECT t, 'code', 'unique', n FROM dup
UNION ALL SELECT 'tbcategories', 'description', 'max_length', COUNT(*) FILTER (WHERE length(description) > 150) FROM tbcategories
UNION ALL SELECT 'tbproducts', 'description', 'max_length', COUNT(*) FILTER (WHERE length(description) > 150) FROM tbproducts
UNION ALL SELECT 'tbcustomers', 'Name', 'max_length', COUNT(*) FILTER (WHERE length("Name") > 100) FROM tbcustomers
UNION ALL SELECT 'tbcustomers', 'Address', 'max_length', COUNT(*) FILTER (WHERE length("Address") > 250) FROM tbcustomers
UNION ALL SELECT 'tbcustomers', 'Phone', 'max_length', COUNT(*) FILTER (WHERE length("Phone") > 25) FROM tbcustomers
UNION ALL SELECT 'tbcustomers', 'Email', 'max_length', COUNT(*) FILTER (WHERE length("Email") > 100) FROM tbcustomers
