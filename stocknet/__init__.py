"""Demand and supply netting for production planning, on Spark.

From open customer orders, safety stock, stock on hand and goods in transit,
works out how much each production line still has to make, in total and
within the next few working days.
"""
