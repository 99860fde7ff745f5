"""panelforge: point-in-time equity panels and characteristics on Apache Spark.

The library turns vendor stock-price, statement, currency and industry tables into
daily and monthly security panels, accounting and market characteristics, and
country-level market and factor returns. Every job is a DataFrame plan that Spark
optimises and runs; see README.md for the module map.
"""

__version__ = "0.1.0"
