"""tillroll: retail order ETL and sales analytics on Spark.

Raw landing tables of customers, products and orders arrive as text, with
duplicates, placeholder tokens and malformed numbers and dates.  The package
cleans them deterministically (first row in file order wins, before
validation), joins the survivors into one 13-column sales table, and computes
the business insights, audits and incremental loads on top of it.

Every function is a plain DataFrame -> DataFrame (or Column -> Column)
transformation built from native Spark expressions, so Catalyst plans, prunes
and distributes all of the work.
"""

__version__ = "0.1.0"
