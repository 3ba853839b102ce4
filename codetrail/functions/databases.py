"""Database mentions in file contents by fixed keyword lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from codetrail.functions.text import col

# Database labels with the needles that reveal them (case-sensitive
# substrings).  The MongoDB and Cassandra needles are each one literal string
# with commas inside, kept as the original list has them, so "mongo" alone
# matches nothing.
DATABASES = (
    ("MySql", ("MySql", "mysql", "MYSQL")),
    ("PostgreSQL", ("Postgre", "postgre", "POSTGRE")),
    ("SQLite", ("SQLite", "sqlite", "SQLITE")),
    ("MongoDB", ("Mongo, mongo, MONGO",)),
    ("Cassandra", ("Cassandra, cassandra, CASSANDRA",)),
    ("Oracle", ("Oracle", "oracle", "ORACLE")),
)


def database_tags(text: "str | Column", databases=DATABASES) -> Column:
    """Sorted array of labels having at least one needle in ``text``.

    Binary content is decoded in a projection of its own (:func:`as_text`), or
    every needle would decode it again.

    Null text gives an empty array.  Built from ``when`` and
    ``array_compact`` so it stays inside whole-stage code generation.
    """
    text = col(text)
    labels = []
    for label, needles in databases:
        cond = F.lit(False)
        for needle in needles:
            cond = cond | text.contains(needle)
        labels.append(F.when(F.coalesce(cond, F.lit(False)), F.lit(label)))
    return F.array_sort(F.array_compact(F.array(*labels)))
