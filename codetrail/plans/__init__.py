"""Named analytics queries over code history.

Each query takes ``(spark, source, **parameters)``, where ``source`` is a
folder holding the six history tables or a loaded
:class:`codetrail.sources.history.History`, and returns a lazy DataFrame.
"""
