"""tillstream: a retail lakehouse pipeline on Spark.

Raw point-of-sale events, online orders, CRM and ERP exports land in Bronze as
text payloads.  They are typed into Silver (with latest-wins versions and a
Type 2 customer history), merged incrementally into Gold, checked for data
quality and queried for sales analytics.  Every step is a DataFrame
transformation, so Spark plans, partitions and shuffles the work.
"""

from tillstream.session import configure

__all__ = ["configure"]
