"""cadenza: a Spark-native sales warehouse and analytics library for an online music store.

It loads staging data (catalogue, customers, staff, invoices, exchange rates, department budgets),
builds a star schema with invoice facts in two currencies, and answers business questions over it.
Every job is a function from DataFrames to a DataFrame, so Catalyst plans the whole computation.
"""

__version__ = "0.1.0"
