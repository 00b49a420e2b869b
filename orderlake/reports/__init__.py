"""Business reports on sales, customers and the order lifecycle.

Reports take valid events or one row per active order, so they work on both cleaned bronze and stored silver data.
"""
