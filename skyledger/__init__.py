"""Skyledger: an hourly weather warehouse on PySpark.

Landed weather-service responses are validated, merged into a staging table, loaded into a star
schema and summarised in marts and reports. See README.md for the jobs and how to run them.
"""

__version__ = "0.1.0"
