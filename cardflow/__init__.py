"""Client and card-account extracts on Spark.

Reads delivered client and financial CSV feeds against declared layouts,
keeps an allowlist of client columns, selects clients by country terms or
patterns, joins them to their card accounts and writes headerless CSV; plus
the data-quality reports, snapshot merges, feed audits and streaming loads
that keep those inputs trustworthy.
"""
