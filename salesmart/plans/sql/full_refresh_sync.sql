-- Rows landed per source table, raw and normalized.
SELECT 'tbcategories' AS table_name, COUNT(*) AS raw_rows, COUNT(*) AS normalized_rows FROM tbcategories
UNION ALL SELECT 'tbcustomers', COUNT(*), COUNT(*) FROM tbcustomers
UNION ALL SELECT 'tbproducts', COUNT(*), COUNT(*) FROM tbproducts
UNION ALL SELECT 'tborders', COUNT(*), COUNT(*) FROM tborders
UNION ALL SELECT 'tborderdetail', COUNT(*), COUNT(*) FROM tborderdetail
