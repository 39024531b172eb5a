"""tradelake: yearly foreign-trade import records on Spark.

The library turns landed yearly import files into a cleaned silver table,
product and state rankings (gold), chart-ready series and audits of the
landings themselves. Every job is a DataFrame plan; nothing is collected
except bounded control lists (years, landing ids).

Layout:

* ``sources``    readers for the landing log, landed lines, CSV files,
                 the nomenclature snapshot and JSON payloads
* ``functions``  column expressions (code checks, labels, JSON parsing)
* ``operators``  DataFrame -> DataFrame transformations
* ``plans``      jobs that write the silver and gold tables
* ``streaming``  Structured Streaming versions of the incremental jobs
* ``jobs``       one function per named query, taking (spark, tables_dir)
* ``sql``        DuckDB statements stating the expected result of queries
* ``python -m tradelake``  runs one named query from the command line
"""

__version__ = "0.1.0"
