"""tillroll: sales marts for a café chain, built as Spark DataFrame jobs.

Raw order lines, a start-dated menu price list and a promotion sheet are
cleaned into staging tables, joined into per-line measures and rolled up
into daily, weekly and month-to-date marts.  Every step is a function from
DataFrames to a DataFrame, so Catalyst plans each job as a whole.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
