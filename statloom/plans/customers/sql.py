"""DuckDB SQL equivalents of the customer queries."""

ORDERED_PART_DICTIONARY = """
SELECT l_partkey AS item_id, row_number() OVER (ORDER BY l_partkey) - 1 AS item_no,
    count(DISTINCT o_custkey) AS customers
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE l_partkey IS NOT NULL AND o_custkey IS NOT NULL GROUP BY l_partkey
"""
