SELECT *, ${check_status} AS status
FROM (VALUES
    ('orders', 'unique', 'o_orderkey', 'error',
     (SELECT count(*)
      FROM (SELECT 1 FROM orders GROUP BY o_orderkey HAVING count(o_orderkey) > 1))),
    ('orders', 'not_null', 'o_custkey', 'error', (SELECT count(*) - count(o_custkey) FROM orders)),
    ('orders', 'accepted_values', 'o_orderstatus', 'warn',
     (SELECT count(DISTINCT o_orderstatus) FROM orders WHERE o_orderstatus NOT IN ('F', 'O'))),
    ('orders', 'relationships', 'o_custkey', 'error',
     (SELECT count(o_custkey) FROM orders ANTI JOIN customer ON o_custkey = c_custkey)),
    ('orders', 'relationships', 'o_orderkey', 'warn',
     (SELECT count(o_orderkey) FROM orders ANTI JOIN lineitem ON o_orderkey = l_orderkey)),
    ('lineitem', 'unique', 'l_orderkey', 'warn',
     (SELECT count(*)
      FROM (SELECT 1 FROM lineitem GROUP BY l_orderkey HAVING count(l_orderkey) > 1))),
    ('lineitem', 'not_null', 'l_shipdate', 'error',
     (SELECT count(*) - count(l_shipdate) FROM lineitem)),
    ('lineitem', 'accepted_values', 'l_returnflag', 'error',
     (SELECT count(DISTINCT l_returnflag) FROM lineitem WHERE l_returnflag NOT IN ('A', 'N', 'R'))),
    ('lineitem', 'relationships', 'l_orderkey', 'error',
     (SELECT count(l_orderkey) FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey))
) AS checks (relation, check_name, column_name, severity, failures)
