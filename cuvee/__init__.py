"""Monthly sales reconciliation and price segmentation on Spark.

A wine merchant receives three exports every month: the ERP snapshot (price,
stock), the ERP-to-web link sheet and the web shop's product export (units
sold).  This package cleans and deduplicates them per month, reconciles the two
product identifiers through the link sheet, computes revenue per product and
per month, splits products into premium and ordinary by the z-score of their
price, checks every stage with data-quality gates, and publishes the results as
files, workbooks and tables.

Everything is a lazy DataFrame plan; only the gates and the sinks run actions.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
