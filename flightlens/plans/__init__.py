"""Named analyses and end-to-end jobs.

Each analysis is a function ``(spark, folder, **parameters) -> DataFrame``
that reads the tables in ``folder`` and returns a lazy result. Jobs also
write their outputs to a folder they are given.
"""
