"""Declared schemas of the six code-history tables.

Reading with these schemas (instead of inferring) fixes column types: a file
whose column has another type fails the load instead of changing results.
"""

from pyspark.sql import types as T

S = T.StringType()

REPOSITORIES = T.StructType([
    T.StructField("repository_id", S),
    T.StructField("urls", T.ArrayType(S)),
    T.StructField("is_fork", T.BooleanType()),
])

REFS = T.StructType([
    T.StructField("repository_id", S),
    T.StructField("name", S),
    T.StructField("hash", S),
])

COMMITS = T.StructType([
    T.StructField("repository_id", S),
    T.StructField("reference_name", S),
    T.StructField("hash", S),
    T.StructField("index", T.IntegerType()),
    T.StructField("message", S),
    T.StructField("author_name", S),
    T.StructField("author_email", S),
    T.StructField("author_date", T.TimestampType()),
    T.StructField("committer_name", S),
    T.StructField("committer_email", S),
    T.StructField("committer_date", T.TimestampType()),
    T.StructField("parents", T.ArrayType(S)),
])

TREE_ENTRIES = T.StructType([
    T.StructField("repository_id", S),
    T.StructField("commit_hash", S),
    T.StructField("path", S),
    T.StructField("blob_id", S),
    T.StructField("lang", S),
])

BLOBS = T.StructType([
    T.StructField("blob_id", S),
    T.StructField("content", T.BinaryType()),
    T.StructField("size", T.LongType()),
])

PROP = T.StructType([T.StructField("key", S), T.StructField("value", S)])

NODES = T.StructType([
    T.StructField("blob_id", S),
    T.StructField("pre", T.IntegerType()),
    T.StructField("last", T.IntegerType()),
    T.StructField("parent", T.IntegerType()),
    T.StructField("type", S),
    T.StructField("token", S),
    T.StructField("roles", T.ArrayType(S)),
    T.StructField("props", T.ArrayType(PROP)),
])

#: The current files of every main branch, listed by a later crawl.
SNAPSHOT_FILES = T.StructType([
    T.StructField("repository_id", S),
    T.StructField("path", S),
    T.StructField("blob_id", S),
    T.StructField("lang", S),
])

TABLES = {
    "repositories": REPOSITORIES,
    "refs": REFS,
    "commits": COMMITS,
    "tree_entries": TREE_ENTRIES,
    "blobs": BLOBS,
    "nodes": NODES,
}


def same_columns(actual: T.StructType, declared: T.StructType) -> bool:
    """True when names and data types agree (nullability is ignored)."""
    def strip(dt):
        if isinstance(dt, T.StructType):
            return tuple((f.name, strip(f.dataType)) for f in dt.fields)
        if isinstance(dt, T.ArrayType):
            return ("array", strip(dt.elementType))
        if isinstance(dt, T.MapType):
            return ("map", strip(dt.keyType), strip(dt.valueType))
        return dt.simpleString()
    return strip(actual) == strip(declared)
