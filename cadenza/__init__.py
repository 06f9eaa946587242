"""cadenza: catalog analytics and content-based song recommendation on Spark.

Every job takes DataFrames (or table paths) and returns DataFrames, so one
Spark job answers a whole table of seed requests, users or genre requests.
"""

__version__ = "0.1.0"
