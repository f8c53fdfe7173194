-- Units sold in the 28 days before and after each price change, against all other products.
WITH s_orders AS (
    SELECT code, date_trunc('second', timezone('UTC', COALESCE(orderdate, TIMESTAMPTZ '1970-01-01 00:00:00+00'))) AS order_date
    FROM tborders WHERE code IS NOT NULL
),
sales AS (
    SELECT d.product, o.order_date, SUM(COALESCE(d.quantity, 0)) AS units
    FROM tborderdetail d JOIN s_orders o ON o.code = d.orders WHERE d.product IS NOT NULL GROUP BY ALL
),
prices AS (
    SELECT code, timezone('UTC', valid_from) AS start, CAST(MAX(COALESCE(salevalue, 0)) AS DECIMAL(18, 2)) AS price
    FROM tbproductprices GROUP BY ALL
),
changes AS (
    SELECT * FROM (SELECT *, lag(price) OVER (PARTITION BY code ORDER BY start) AS old_price FROM prices)
    WHERE price <> old_price AND start - INTERVAL 672 HOURS >= (SELECT MIN(order_date) FROM s_orders)
      AND start + INTERVAL 672 HOURS <= (SELECT MAX(order_date) FROM s_orders)
),
own AS (
    SELECT c.code, c.start, SUM(s.units) FILTER (s.order_date < c.start) AS before, SUM(s.units) FILTER (s.order_date >= c.start) AS after
    FROM changes c JOIN sales s ON s.product = c.code AND s.order_date >= c.start - INTERVAL 672 HOURS AND s.order_date < c.start + INTERVAL 672 HOURS
    GROUP BY ALL
),
everything AS (
    SELECT c.start, SUM(s.units) FILTER (s.order_date < c.start) AS before, SUM(s.units) FILTER (s.order_date >= c.start) AS after
    FROM (SELECT DISTINCT start FROM changes) c
    JOIN (SELECT order_date, SUM(units) AS units FROM sales GROUP BY 1) s
      ON s.order_date >= c.start - INTERVAL 672 HOURS AND s.order_date < c.start + INTERVAL 672 HOURS
    GROUP BY 1
),
counted AS (
    SELECT c.*, CAST(COALESCE(o.before, 0) AS BIGINT) AS units_before, CAST(COALESCE(o.after, 0) AS BIGINT) AS units_after,
           COALESCE(e.before, 0) AS all_before, COALESCE(e.after, 0) AS all_after
    FROM changes c LEFT JOIN own o USING (code, start) LEFT JOIN everything e USING (start)
)
SELECT code AS product_code, start AS valid_from, old_price, price AS new_price, units_before, units_after,
       CAST(units_after AS DOUBLE) * (all_before - units_before)
           / NULLIF(CAST(units_before AS DOUBLE) * (all_after - units_after), 0) AS effect
FROM counted
