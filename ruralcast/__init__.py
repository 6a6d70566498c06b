"""ruralcast: monthly rural-credit indicator panels, cleaning, regression and seasonal forecasts on Spark.

Operators take and return DataFrames and accept grouping keys, so one call
serves one series or a table of many. Jobs in ``ruralcast.plans`` read a folder
of raw tables and write their results under the session's shared work folder.
"""

__version__ = "0.1.0"
