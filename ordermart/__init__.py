"""ordermart: order and customer analytics on Spark.

Raw order-system tables go in; typed staging views, enriched orders and line
items, marts (orders, customers, RFM scores, monthly revenue), a type-2 order
history and data-quality checks come out.  Every step is a DataFrame function,
so Catalyst plans the whole chain and Spark runs it at cluster scale.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
