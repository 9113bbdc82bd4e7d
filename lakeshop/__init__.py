"""lakeshop: a retail lakehouse on PySpark.

Raw client and purchase lines are landed (bronze), cleaned into one row per client and
per purchase (silver), summarised per client, product, month and country (gold), then
published and queried. Every step is a lazy DataFrame function built from native Spark
expressions.
"""

__version__ = "0.1.0"
