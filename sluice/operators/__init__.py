"""DataFrame-to-DataFrame operators of the cleaners.

Each takes and returns a DataFrame and is built from Spark's own functions,
so it works on a table and on a micro-batch alike.
"""
