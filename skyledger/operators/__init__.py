"""DataFrame-to-DataFrame transformations. None of them publishes a table.

Three kinds of input are used throughout:

* ``observations``: raw source rows.
* ``readings``: raw rows that pass staging validation, from :func:`skyledger.operators.staging.filter_valid_readings`.
* ``days``: one row per station and collection date, from :mod:`skyledger.operators.days`.
"""
