-- Every version of each order in the raw history, with the time it held.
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
records AS (
    SELECT DISTINCT ON (_row_id) * FROM parsed WHERE code IS NOT NULL
),
marked AS (
    SELECT *, row_number() OVER o AS n, lag(customer) OVER o AS c, lag(orderdate) OVER o AS d
    FROM records WINDOW o AS (PARTITION BY code ORDER BY _emitted_at, _row_id)
),
versions AS (
    SELECT * FROM marked WHERE n = 1 OR customer IS DISTINCT FROM c OR orderdate IS DISTINCT FROM d
)
SELECT code, CAST(count(*) OVER (PARTITION BY code ORDER BY n) AS INTEGER) AS version, customer, orderdate,
       _emitted_at AS valid_from, lead(_emitted_at) OVER (PARTITION BY code ORDER BY n) AS valid_to,
       n = max(n) OVER (PARTITION BY code) AS is_current
FROM versions
