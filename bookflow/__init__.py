"""Order-book snapshot analytics on Spark.

A market scanner polls paged JSON order feeds per region. This package turns
the landed pages and the archived order rows into a current order book per
region and a time series of volume-weighted market statistics, using the
DataFrame API so that Catalyst plans every step.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
