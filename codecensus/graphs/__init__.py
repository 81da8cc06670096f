"""Graph algorithms built from joins and aggregations on materialized ``(src, dst)`` edge tables.

Each iteration is written to shared storage. This truncates the lineage, tolerates executor loss,
and makes both sides of the next join plain tables whose hot keys can be counted and salted.
Intermediate tables are deleted once the next iteration no longer needs them.
"""
