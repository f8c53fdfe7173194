-- Orders strictly after the stored mark.
SELECT code, customer, timezone('UTC', orderdate) AS orderdate
FROM tborders
WHERE orderdate > TIMESTAMPTZ '2026-06-30 00:00:00+00'
