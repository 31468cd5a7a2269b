"""salesdock: a Spark-native sales warehouse.

Raw shop feeds (orders, customers, products and their change feeds) are landed
as raw tables, cleaned and validated into a staging layer, loaded into a star
schema (calendar, product and versioned customer dimensions around an order
fact table) and published as daily revenue, product and customer-segment
marts.  Every step is a DataFrame transformation, so Catalyst plans it and the
cluster runs it; the stored warehouse keeps its tables as Parquet folders.
"""

__all__ = ["schemas"]
