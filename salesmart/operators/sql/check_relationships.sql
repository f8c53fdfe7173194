-- Order lines whose order code matches no order.
SELECT d.orders AS from_field
FROM tborderdetail d
WHERE d.orders IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tborders o WHERE o.code = d.orders)
