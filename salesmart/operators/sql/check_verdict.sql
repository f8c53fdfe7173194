-- Verdict of the order-line to order relationship check.
SELECT COUNT(*) AS failures, COUNT(*) <> 0 AS should_warn, COUNT(*) <> 0 AS should_error
FROM tborderdetail d
WHERE d.orders IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tborders o WHERE o.code = d.orders)
