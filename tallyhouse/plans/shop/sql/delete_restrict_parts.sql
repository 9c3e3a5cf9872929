SELECT p_partkey, count(l_partkey) AS blocking_lines, max(count(l_partkey)) OVER () = 0 AS deleted
FROM part LEFT JOIN lineitem ON l_partkey = p_partkey
WHERE p_type = 'PROMO'
GROUP BY p_partkey
