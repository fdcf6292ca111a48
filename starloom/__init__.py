"""starloom: a Spark-native ELT and analytics library for online-marketplace data.

It cleans landing CSV exports, loads them into all-string raw tables, types them
into staging tables and builds a star schema of dimensions and a sales fact,
plus data-quality reports and marketplace analytics on top of the same tables.
Every step is a DataFrame transformation that Catalyst plans and Spark runs.
"""

__version__ = "0.1.0"
