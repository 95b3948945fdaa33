"""ordertide: marketplace order analytics on Spark.

Profiles raw order extracts, cleans them into typed staging tables (in full
or incrementally), and builds the intermediate tables, the sales fact and
the marts that reporting reads.  Everything is a DataFrame transformation,
so Catalyst plans it and the cluster runs it.
"""

__all__ = ["schemas"]
