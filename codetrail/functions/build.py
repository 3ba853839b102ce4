"""Build system of a file, from its language label and path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from codetrail.functions.text import col

# Language label of a build file -> build system it reveals.
BUILD_SYSTEMS_BY_LANG = (
    ("Maven POM", "Apache Maven"),
    ("Ant Build System", "Apache Ant"),
    ("Gradle", "Gradle"),
)

# A path containing this marks an sbt build (whatever its language label).
SBT_PATH_WORD = "build.sbt"


def build_system(lang: "str | Column", path: "str | Column") -> Column:
    """Build system label, or null for files that reveal none."""
    lang_c, path_c = col(lang), col(path)
    expr = None
    for label, system in BUILD_SYSTEMS_BY_LANG:
        cond = lang_c == label
        expr = F.when(cond, system) if expr is None else expr.when(cond, system)
    return expr.when(path_c.contains(SBT_PATH_WORD), "sbt")
