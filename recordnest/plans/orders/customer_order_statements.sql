WITH line_lists AS (
    SELECT l_orderkey,
           string_agg(format('Line(l_linenumber={}, l_partkey={}, l_returnflag={})',
                             coalesce(l_linenumber::VARCHAR, 'null'), coalesce(l_partkey::VARCHAR, 'null'),
                             coalesce(l_returnflag, 'null')), ', '
                      ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, l_returnflag NULLS FIRST) AS items
    FROM lineitem
    GROUP BY l_orderkey
), order_lists AS (
    SELECT o_custkey,
           string_agg(concat('Order(o_orderkey=', o_orderkey, ', o_orderstatus=', coalesce(o_orderstatus, 'null'),
                             ', lines=[', items, '])'), ', ' ORDER BY o_orderkey) AS items
    FROM orders LEFT JOIN line_lists ON l_orderkey = o_orderkey
    GROUP BY o_custkey
)
SELECT c_custkey,
       concat('Customer(c_custkey=', c_custkey, ', c_name=', coalesce(c_name, 'null'),
              ', orders=[', items, '])') AS line
FROM customer LEFT JOIN order_lists ON o_custkey = c_custkey
