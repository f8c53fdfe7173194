-- Orders whose customer is NULL.
SELECT code, customer, timezone('UTC', orderdate) AS orderdate
FROM tborders
WHERE customer IS NULL
