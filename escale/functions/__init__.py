"""Row-level SQL expression builders.

Each function takes Spark SQL expression strings and returns one, for use in `selectExpr`, `where`
or `expr`. The expressions use only built-in functions, never fail on malformed values and do not
depend on the session's time zone or ANSI mode.
"""
