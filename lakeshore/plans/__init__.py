"""Jobs per data family: prices, issues, services, files, schemas, reports and streams.

Each module holds DataFrame-to-DataFrame transforms and, at the end,
functions of (spark, root) that read the family's tables under ``root``
and return one query's result.
"""
