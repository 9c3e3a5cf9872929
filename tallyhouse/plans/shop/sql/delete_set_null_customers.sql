SELECT o_orderkey, if(c_acctbal < 0, NULL, o_custkey) AS o_custkey, (c_acctbal < 0) IS TRUE AS cleared
FROM orders LEFT JOIN customer ON c_custkey = o_custkey
