-- Every row of the orders source as it stands.
SELECT code, customer, timezone('UTC', orderdate) AS orderdate
FROM tborders
