SELECT
    o_orderkey,
    deleted,
    count(l_orderkey) FILTER (deleted) AS lines_removed,
    count(l_orderkey) FILTER (NOT deleted) AS lines_left
FROM (SELECT *, (o_orderstatus = 'F' AND o_orderdate < '1997-01-01') IS TRUE AS deleted FROM orders)
LEFT JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY ALL
