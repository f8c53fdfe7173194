-- The 25 silver data checks, one verdict row each.
WITH
s_categories AS (
    SELECT code, COALESCE(description, '') AS description
    FROM tbcategories WHERE code IS NOT NULL
),
s_customers AS (
    SELECT code, COALESCE("Name", '') AS name, COALESCE("Email", '') AS email
    FROM tbcustomers WHERE code IS NOT NULL
),
s_products AS (
    SELECT p.code,
           COALESCE(p.description, '') AS description,
           CAST(COALESCE(p.salevalue, 0) AS DECIMAL(18, 2)) AS sale_value,
           COALESCE(p.active = 1, FALSE) AS is_active,
           COALESCE(p.category, 0) AS category_code,
           COALESCE(c.description, '') AS category_description
    FROM tbproducts p
    LEFT JOIN s_categories c ON c.code = COALESCE(p.category, 0)
    WHERE p.code IS NOT NULL
),
s_orders AS (
    SELECT o.code,
           COALESCE(o.customer, 0) AS customer_code,
           COALESCE(cu.name, '') AS customer_name,
           COALESCE(cu.email, '') AS customer_email,
           date_trunc('second', timezone('UTC', COALESCE(o.orderdate, TIMESTAMPTZ '1970-01-01 00:00:00+00'))) AS order_date
    FROM tborders o
    LEFT JOIN s_customers cu ON cu.code = COALESCE(o.customer, 0)
    WHERE o.code IS NOT NULL
),
s_lines AS (
    SELECT d.orders AS orders_code,
           d.product AS product_code,
           COALESCE(p.description, '') AS product_description,
           COALESCE(p.sale_value, CAST(0 AS DECIMAL(18, 2))) AS sale_value,
           COALESCE(d.quantity, 0) AS quantity,
           CAST(COALESCE(d.salesvalue, 0) AS DECIMAL(18, 2)) AS line_total
    FROM tborderdetail d
    LEFT JOIN s_products p ON p.code = d.product
    WHERE d.orders IS NOT NULL AND d.product IS NOT NULL
),
monthly AS (
    SELECT CAST(year(o.order_date) AS INTEGER) AS year,
           CAST(month(o.order_date) AS INTEGER) AS month,
           strftime(o.order_date, '%Y-%m') AS period,
           COUNT(DISTINCT o.code) AS total_orders,
           CAST(SUM(l.quantity * l.sale_value) AS DECIMAL(38, 2)) AS total_revenue
    FROM s_orders o
    JOIN s_lines l ON l.orders_code = o.code
    GROUP BY 1, 2, 3
),
with_prev AS (
    SELECT *, NULLIF(LAG(total_revenue) OVER (ORDER BY year, month), 0) AS prev_month_revenue
    FROM monthly
),
period AS (
    SELECT year, month, period, total_orders, total_revenue,
           CAST(prev_month_revenue AS DECIMAL(38, 2)) AS prev_month_revenue,
           round_even((CAST(total_revenue AS DOUBLE) - CAST(prev_month_revenue AS DOUBLE))
                      / CAST(prev_month_revenue AS DOUBLE) * 100 * 100, 0) / 100 AS mom_growth_pct
    FROM with_prev
),
checks AS (
SELECT 'silver_categories' AS table_name, 'code' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM s_categories WHERE "code" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_categories' AS table_name, 'description' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM s_categories WHERE "description" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_categories' AS table_name, 'code' AS column_name, 'unique' AS check_name, CAST((SELECT COUNT(*) FROM (SELECT "code" FROM s_categories WHERE "code" IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_products' AS table_name, 'code' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM s_products WHERE "code" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_products' AS table_name, 'description' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM s_products WHERE "description" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_products' AS table_name, 'sale_value' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM s_products WHERE "sale_value" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_products' AS table_name, 'is_active' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM s_products WHERE "is_active" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_products' AS table_name, 'category_code' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM s_products WHERE "category_code" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_products' AS table_name, 'category_description' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM s_products WHERE "category_description" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_products' AS table_name, 'code' AS column_name, 'unique' AS check_name, CAST((SELECT COUNT(*) FROM (SELECT "code" FROM s_products WHERE "code" IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_products' AS table_name, 'category_code' AS column_name, 'relationships' AS check_name, CAST((SELECT COUNT(*) FROM s_products c WHERE c."category_code" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_categories p WHERE p."code" = c."category_code")) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_customers' AS table_name, 'code' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM s_customers WHERE "code" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_customers' AS table_name, 'name' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM s_customers WHERE "name" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_customers' AS table_name, 'email' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM s_customers WHERE "email" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_customers' AS table_name, 'code' AS column_name, 'unique' AS check_name, CAST((SELECT COUNT(*) FROM (SELECT "code" FROM s_customers WHERE "code" IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_orders' AS table_name, 'code' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM s_orders WHERE "code" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_orders' AS table_name, 'customer_code' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM s_orders WHERE "customer_code" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_orders' AS table_name, 'order_date' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM s_orders WHERE "order_date" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_orders' AS table_name, 'code' AS column_name, 'unique' AS check_name, CAST((SELECT COUNT(*) FROM (SELECT "code" FROM s_orders WHERE "code" IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_orders' AS table_name, 'customer_code' AS column_name, 'relationships' AS check_name, CAST((SELECT COUNT(*) FROM s_orders c WHERE c."customer_code" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_customers p WHERE p."code" = c."customer_code")) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_order_details' AS table_name, 'orders_code' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM s_lines WHERE "orders_code" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_order_details' AS table_name, 'product_code' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM s_lines WHERE "product_code" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_order_details' AS table_name, 'quantity' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM s_lines WHERE "quantity" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_order_details' AS table_name, 'orders_code' AS column_name, 'relationships' AS check_name, CAST((SELECT COUNT(*) FROM s_lines c WHERE c."orders_code" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_orders p WHERE p."code" = c."orders_code")) AS BIGINT) AS failures
UNION ALL
SELECT 'silver_order_details' AS table_name, 'product_code' AS column_name, 'relationships' AS check_name, CAST((SELECT COUNT(*) FROM s_lines c WHERE c."product_code" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_products p WHERE p."code" = c."product_code")) AS BIGINT) AS failures
)
SELECT table_name, column_name, check_name, failures, failures <> 0 AS should_warn, failures <> 0 AS should_error
FROM checks
