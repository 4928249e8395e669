"""Sales-pipeline and work-order analytics on Spark.

The package reads landed exports of two work boards (deals and work orders),
cleans them into typed tables, audits their quality, joins deals to their work
orders and computes pipeline, revenue, risk, sector, owner and conversion
figures.  Every operator is a function from DataFrames to DataFrames built from
Spark's own expressions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
