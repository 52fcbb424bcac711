"""martkit: a Spark-native data mart for brokerage data.

It loads order, customer, account, stock and price-bar tables, checks them
against declarative quality constraints, profiles their columns, publishes
tables and reports to a mart, and answers the mart's questions (orders per
day, most bought ticker per age band and sex, and so on). Every operator is
written with Spark's DataFrame API so the same code runs on a laptop or on a
cluster.
"""

__version__ = "0.1.0"
