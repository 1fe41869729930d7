"""feedloom: incremental loading of nested JSON job-posting feeds into a flat warehouse.

The library selects recent feed files, finds postings the warehouse does not hold yet,
keeps one version per posting, flattens and types them against a declared column
contract, profiles missing values and appends the result to a Parquet or JDBC table,
as a rerunnable batch or through Structured Streaming.

Everything runs as Spark DataFrame plans built from built-in expressions, so Catalyst
keeps projections, filters and joins inside whole-stage code generation.
"""

__version__ = "0.1.0"
