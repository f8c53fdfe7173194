-- The first ten normalized raw order records, NULLs first.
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
normalized AS (
    SELECT code, customer, orderdate, _row_id, _emitted_at,
           TIMESTAMP '2027-01-02 00:00:00' AS _normalized_at,
           left(sha256('{"code":' || COALESCE(CAST(code AS VARCHAR), 'null')
                  || ',"customer":' || COALESCE(CAST(customer AS VARCHAR), 'null')
                  || ',"orderdate":' || COALESCE('"' || strftime(orderdate, '%Y-%m-%dT%H:%M:%S.%fZ') || '"', 'null')
                  || '}'), 32) AS _row_hash
    FROM parsed
)
SELECT * FROM normalized
ORDER BY code NULLS FIRST, customer NULLS FIRST, orderdate NULLS FIRST, _row_id NULLS FIRST
LIMIT 10
