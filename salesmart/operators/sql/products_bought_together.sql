-- For each product, the five others that share most orders with it.
WITH
baskets AS (
    SELECT DISTINCT orders AS orders_code, product AS product_code
    FROM tborderdetail
    WHERE orders IS NOT NULL AND product IN (SELECT code FROM tbproducts WHERE code IS NOT NULL)
),
held AS (
    SELECT product_code, COUNT(*) AS n FROM baskets GROUP BY product_code
),
pairs AS (
    SELECT a.product_code, b.product_code AS companion_code, COUNT(*) AS shared_orders
    FROM baskets a
    JOIN baskets b ON b.orders_code = a.orders_code AND b.product_code <> a.product_code
    GROUP BY a.product_code, b.product_code
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_code ORDER BY shared_orders DESC, companion_code) AS rank
    FROM pairs
)
SELECT r.product_code, r.rank, r.companion_code, r.shared_orders,
       CAST(r.shared_orders AS DOUBLE) * CAST((SELECT COUNT(DISTINCT orders_code) FROM baskets) AS DOUBLE)
       / (CAST(p.n AS DOUBLE) * CAST(c.n AS DOUBLE)) AS lift
FROM ranked r
JOIN held p ON p.product_code = r.product_code
JOIN held c ON c.product_code = r.companion_code
WHERE r.rank <= 5
