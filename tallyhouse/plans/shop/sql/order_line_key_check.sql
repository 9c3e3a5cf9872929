SELECT
    l_orderkey,
    l_linenumber,
    if(l_orderkey IS NULL OR l_linenumber IS NULL, 'null_key', 'duplicate') AS kind,
    count(*) AS row_count
FROM lineitem
GROUP BY ALL
HAVING kind = 'null_key' OR row_count > 1
