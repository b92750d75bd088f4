"""DataFrame-to-DataFrame steps that the queries are composed from.

Operators are lazy and take column names, so both sales channels share one
implementation.  Lookup joins are plain left joins: a lookup key listed twice
repeats the sales row, which is the documented behaviour of the reports.
"""
