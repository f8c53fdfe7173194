-- Ranges of 100 order codes in which the raw history's latest orders and the source differ.
WITH parsed AS (
    SELECT _row_id, _emitted_at, CASE WHEN json_valid(_payload) THEN _payload END AS p FROM raw_tborders
),
history AS (
    SELECT CAST(json_extract_string(p, '$.code') AS BIGINT) AS code,
           CAST(json_extract_string(p, '$.customer') AS BIGINT) AS customer,
           CAST(rtrim(json_extract_string(p, '$.orderdate'), 'Z') || '+00:00' AS TIMESTAMPTZ) AS orderdate,
           row_number() OVER (PARTITION BY CAST(json_extract_string(p, '$.code') AS BIGINT)
                              ORDER BY _emitted_at DESC, _row_id DESC) AS newest
    FROM parsed WHERE json_extract_string(p, '$.code') IS NOT NULL
),
both_sides AS (
    SELECT COALESCE(s.code, t.code) AS code, t.code IS NOT NULL AS stored, s.code IS NOT NULL AS present,
           t.customer IS NOT DISTINCT FROM s.customer AND t.orderdate IS NOT DISTINCT FROM s.orderdate AS same
    FROM (SELECT * FROM history WHERE newest = 1) t FULL JOIN tborders s ON s.code = t.code
)
SELECT CAST(floor(code / 100.0) * 100 AS BIGINT) AS range_start,
       COUNT(*) FILTER (stored) AS stored_orders,
       COUNT(*) FILTER (present) AS source_orders,
       COUNT(*) FILTER (NOT stored) AS missing,
       COUNT(*) FILTER (NOT present) AS deleted,
       COUNT(*) FILTER (stored AND present AND NOT same) AS changed
FROM both_sides
GROUP BY 1
HAVING COUNT(*) FILTER (NOT (stored AND present AND same)) > 0
