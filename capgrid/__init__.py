"""capgrid: collect and consolidate pipeline capacity reports with Spark.

Submitted collection runs expand into tasks (run, target, gas day, cycle); tasks are
matched to an archive of fetched responses; report documents (CSV, TSV, XLSX) are
parsed under their own headers into a long cell table; cells are unioned by column
name, profiled, typed and written as wide CSV snapshots. Every step is a DataFrame
job, so one gas day and a multi-year backfill run the same way.
"""

__version__ = "0.1.0"
