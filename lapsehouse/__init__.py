"""lapsehouse: a health-insurance lapse warehouse built on Spark DataFrames.

The package turns raw client feeds, product exports and lapse deliveries
into a checked star schema:

* ``sources``   - readers for the raw tables and the warehouse folder that
                  holds staged tables, dimensions, facts and logs.
* ``functions`` - column expressions (text normalisation, money parsing,
                  calendar attributes, CSV field splitting).
* ``operators`` - reusable DataFrame operators (keep-newest deduplication,
                  distributed row numbering, type 1 upserts, exact medians,
                  imputation, key lookups, quality checks).
* ``plans``     - the warehouse jobs themselves, each a function of
                  ``(spark, tables_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
