-- Monthly revenue as each load's report showed it, and what the load restated.
WITH valid AS (
    SELECT *, CASE WHEN json_valid(_payload) THEN _payload END AS _j
    FROM raw_tborders
),
raw AS (
    SELECT *, COALESCE(json_type(_j) = 'OBJECT', FALSE) AS _ok, CASE WHEN json_type(_j) = 'OBJECT' THEN _j END AS _o
    FROM valid
),
parsed AS (
    SELECT _row_id, _payload, timezone('UTC', _emitted_at) AS _emitted_at, _ok,
           CASE WHEN json_type(_o, '$.code') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract_string(_o, '$.code') AS BIGINT) END AS code,
           CASE WHEN json_type(_o, '$.customer') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract_string(_o, '$.customer') AS BIGINT) END AS customer,
           CASE WHEN json_type(_o, '$.orderdate') = 'VARCHAR'
                THEN json_extract_string(_o, '$.orderdate') END AS _orderdate_text,
           CASE WHEN json_type(_o, '$.orderdate') = 'VARCHAR'
                THEN TRY_CAST(regexp_replace(json_extract_string(_o, '$.orderdate'), 'Z$', '') AS TIMESTAMP)
           END AS orderdate
    FROM raw
),
loads AS (
    SELECT CAST(timezone('UTC', _emitted_at) AS DATE) AS load_date, MAX(timezone('UTC', _emitted_at)) AS at
    FROM raw_tborders GROUP BY 1
),
known_orders AS (
    SELECT l.load_date, l.at, p.code, arg_max(COALESCE(p.orderdate, TIMESTAMP '1970-01-01'), (p._emitted_at, p._row_id)) AS order_date
    FROM loads l JOIN parsed p ON p._emitted_at <= l.at
    WHERE p.code IS NOT NULL GROUP BY ALL
),
prices AS (
    SELECT code, timezone('UTC', valid_from) AS valid_from, MAX(COALESCE(salevalue, 0)) AS price
    FROM tbproductprices GROUP BY ALL
),
joined AS (
    SELECT o.load_date, o.at, o.code, strftime(o.order_date, '%Y-%m') AS period, d.product, COALESCE(d.quantity, 0) AS quantity
    FROM known_orders o JOIN tborderdetail d ON d.orders = o.code WHERE d.product IS NOT NULL
),
reports AS (
    SELECT j.load_date, j.period, COUNT(DISTINCT j.code) AS total_orders,
           CAST(SUM(j.quantity * COALESCE(p.price, 0)) AS DECIMAL(38, 2)) AS total_revenue
    FROM joined j ASOF LEFT JOIN prices p ON p.code = j.product AND p.valid_from <= j.at
    GROUP BY ALL
),
steps AS (SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS previous FROM loads)
SELECT r.load_date, r.period, r.total_orders, r.total_revenue,
       CAST(r.total_revenue - b.total_revenue AS DECIMAL(38, 2)) AS restated
FROM reports r JOIN steps s USING (load_date)
LEFT JOIN reports b ON b.load_date = s.previous AND b.period = r.period
