-- The 23 gold data checks, one verdict row each.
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
g_order_summary AS (
    SELECT o.code AS order_code, o.order_date, o.customer_name, o.customer_email,
           CAST(SUM(l.quantity) AS BIGINT) AS total_items,
           CAST(SUM(l.quantity * l.sale_value) AS DECIMAL(38, 2)) AS total_revenue,
           round_even(CAST(SUM(l.quantity * l.sale_value) AS DOUBLE)
                      / NULLIF(CAST(SUM(l.quantity) AS DOUBLE), 0) * 100, 0) / 100 AS avg_item_value
    FROM s_orders o JOIN s_lines l ON l.orders_code = o.code
    GROUP BY o.code, o.order_date, o.customer_name, o.customer_email
),
g_product AS (
    SELECT p.code AS product_code, p.description AS product_description, p.is_active,
           COUNT(DISTINCT l.orders_code) AS total_orders,
           CAST(SUM(l.quantity * l.sale_value) AS DECIMAL(38, 2)) AS total_revenue
    FROM s_lines l JOIN s_products p ON p.code = l.product_code
    GROUP BY p.code, p.description, p.category_description, p.is_active
),
g_category_base AS (
    SELECT p.category_description,
           CAST(SUM(l.quantity * l.sale_value) AS DECIMAL(38, 2)) AS total_revenue
    FROM s_lines l JOIN s_products p ON p.code = l.product_code
    GROUP BY p.category_description
),
g_category AS (
    SELECT category_description, total_revenue,
           round_even(CAST(total_revenue AS DOUBLE)
                      / NULLIF(CAST(SUM(total_revenue) OVER () AS DOUBLE), 0) * 100 * 100, 0) / 100 AS revenue_share_pct
    FROM g_category_base
),
g_customer AS (
    SELECT o.customer_name, o.customer_email, COUNT(DISTINCT o.code) AS total_orders,
           CAST(SUM(l.quantity * l.sale_value) AS DECIMAL(38, 2)) AS total_revenue
    FROM s_orders o JOIN s_lines l ON l.orders_code = o.code
    GROUP BY o.customer_name, o.customer_email
),
checks AS (
SELECT 'gold_order_summary' AS table_name, 'order_code' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM g_order_summary WHERE "order_code" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_order_summary' AS table_name, 'order_date' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM g_order_summary WHERE "order_date" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_order_summary' AS table_name, 'customer_name' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM g_order_summary WHERE "customer_name" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_order_summary' AS table_name, 'total_items' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM g_order_summary WHERE "total_items" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_order_summary' AS table_name, 'total_revenue' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM g_order_summary WHERE "total_revenue" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_order_summary' AS table_name, 'avg_item_value' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM g_order_summary WHERE "avg_item_value" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_order_summary' AS table_name, 'order_code' AS column_name, 'unique' AS check_name, CAST((SELECT COUNT(*) FROM (SELECT "order_code" FROM g_order_summary WHERE "order_code" IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_sales_by_product' AS table_name, 'product_code' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM g_product WHERE "product_code" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_sales_by_product' AS table_name, 'product_description' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM g_product WHERE "product_description" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_sales_by_product' AS table_name, 'is_active' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM g_product WHERE "is_active" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_sales_by_product' AS table_name, 'total_orders' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM g_product WHERE "total_orders" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_sales_by_product' AS table_name, 'total_revenue' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM g_product WHERE "total_revenue" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_sales_by_category' AS table_name, 'category_description' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM g_category WHERE "category_description" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_sales_by_category' AS table_name, 'total_revenue' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM g_category WHERE "total_revenue" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_sales_by_category' AS table_name, 'revenue_share_pct' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM g_category WHERE "revenue_share_pct" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_sales_by_customer' AS table_name, 'customer_email' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM g_customer WHERE "customer_email" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_sales_by_customer' AS table_name, 'customer_name' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM g_customer WHERE "customer_name" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_sales_by_customer' AS table_name, 'total_orders' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM g_customer WHERE "total_orders" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_sales_by_customer' AS table_name, 'total_revenue' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM g_customer WHERE "total_revenue" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_sales_by_period' AS table_name, 'period' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM period WHERE "period" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_sales_by_period' AS table_name, 'total_orders' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM period WHERE "total_orders" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_sales_by_period' AS table_name, 'total_revenue' AS column_name, 'not_null' AS check_name, CAST((SELECT COUNT(*) FROM period WHERE "total_revenue" IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'gold_sales_by_period' AS table_name, 'period' AS column_name, 'unique' AS check_name, CAST((SELECT COUNT(*) FROM (SELECT "period" FROM period WHERE "period" IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS failures
)
SELECT table_name, column_name, check_name, failures, failures <> 0 AS should_warn, failures <> 0 AS should_error
FROM checks
