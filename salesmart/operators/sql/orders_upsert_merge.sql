-- Orders snapshot merged into the latest raw versions, with the action taken.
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
latest AS (
    SELECT code, customer, orderdate
    FROM (
        SELECT *, row_number() OVER (PARTITION BY code ORDER BY _emitted_at DESC, _row_id DESC) AS rn
        FROM parsed WHERE code IS NOT NULL
    )
    WHERE rn = 1
),
snap AS (SELECT code, customer, timezone('UTC', orderdate) AS orderdate FROM tborders)
SELECT COALESCE(s.code, t.code) AS code,
       CASE WHEN s.code IS NOT NULL THEN s.customer ELSE t.customer END AS customer,
       CASE WHEN s.code IS NOT NULL THEN s.orderdate ELSE t.orderdate END AS orderdate,
       CASE WHEN t.code IS NULL THEN 'insert'
            WHEN s.code IS NULL THEN 'delete'
            WHEN s.customer IS NOT DISTINCT FROM t.customer
             AND s.orderdate IS NOT DISTINCT FROM t.orderdate THEN 'unchanged'
            ELSE 'update' END AS action
FROM latest t
FULL OUTER JOIN snap s ON s.code = t.code
