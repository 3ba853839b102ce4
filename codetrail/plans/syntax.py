"""Code-structure questions answered over the syntax-tree node table.

Files come from navigation (latest main-branch files or HEAD files); their
nodes are restricted to those blobs with a semi join before any selection, and
selections count per blob first, so a blob that sits at many paths is counted
once and joined back to every path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetrail.functions.text import utc_year
from codetrail.operators import navigation as nav
from codetrail.operators.nodes import (Step, child, count_per_blob, descendant, nodes_of_blobs,
                                       select_nodes, tokens_per_blob, union_nodes)
from codetrail.operators.scan import exclusive_running
from codetrail.plans.sql_parts import HEAD_FILES, MAIN_FILES
from codetrail.sources.history import History

# Paths used by the queries below, as typed steps.
FIELDS = (descendant(type="FieldDeclaration"),)
VARARGS = (descendant(type="MethodDeclaration"),
           child(type="SingleVariableDeclaration", props=(("varargs", "true"),)))
PRIMITIVE_FIELD_TYPES = (descendant(type="FieldDeclaration"),
                         descendant(type="PrimitiveType", has_token=True))
NAMED_FIELD_TYPES = (descendant(type="FieldDeclaration"), descendant(type="SimpleType"),
                     child(type="SimpleName", has_token=True))
PUBLIC_METHODS = (descendant(type="MethodDeclaration",
                             having=((child(type="Modifier", token="public"),),)),)
CLASS_METHODS = (descendant(type="ClassDef.body"),
                 child(roles=("Function", "Declaration", "Identifier")))
CALL_ARGUMENTS = (descendant(roles=("Function", "Call")), child(roles=("Argument",)))
DECLARED_ARGUMENTS = (descendant(type="FunctionDef"), descendant(roles=("Argument", "Identifier")))
DEFAULT_ARGUMENTS = (descendant(type="FunctionDef"), descendant(type="arguments.defaults"),
                     child(roles=("Literal",)))
LAMBDAS = (descendant(type="Lambda", roles=("Function", "Declaration")),)
PRIVATE_METHOD_MODIFIERS = (descendant(type="MethodDeclaration"),
                            child(type="Modifier", token="private"))
LINE_COMMENTS = (descendant(type="LineComment", roles=("Comment",)),)


def keyword_path(keyword: str) -> tuple[Step, ...]:
    return (descendant(token=keyword),)


def _lang_main_files(h: History, languages) -> DataFrame:
    return nav.main_files(h).filter(F.col("lang").isin(list(languages)))


def _sum_per_repository(files: DataFrame, per_blob: DataFrame, out: str) -> DataFrame:
    """Sum a per-blob count over files (a blob at two paths counts twice); zeros kept."""
    return (files.select("repository_id", "blob_id")
            .join(per_blob, "blob_id", "left")
            .groupBy("repository_id")
            .agg(F.sum(F.coalesce("n", F.lit(0))).cast("long").alias(out)))


def _count_in_main_files(h: History, steps, out: str, language: str = "Java") -> DataFrame:
    files = _lang_main_files(h, [language])
    selected = select_nodes(h.nodes, steps, within=files)
    return _sum_per_repository(files, count_per_blob(selected), out)


def largest_projects_by_nodes(spark: SparkSession, source, n: int = 5,
                              languages=("Python", "Java")) -> DataFrame:
    """The ``n`` repositories with most syntax-tree nodes over main Java and Python files."""
    h = History.of(spark, source)
    files = _lang_main_files(h, languages)
    per_blob = count_per_blob(nodes_of_blobs(h.nodes, files))
    return (_sum_per_repository(files, per_blob, "nodes")
            .orderBy(F.desc("nodes"), F.asc("repository_id")).limit(n))


def invalid_files_per_project(spark: SparkSession, source, language: str = "Python",
                              only_invalid: bool = False) -> DataFrame:
    """Distinct blob ids (and their number) of main files in ``language`` per repository.

    With ``only_invalid`` only blobs without any syntax tree are listed.
    """
    h = History.of(spark, source)
    files = _lang_main_files(h, [language])
    if only_invalid:
        files = files.join(h.nodes.select("blob_id"), "blob_id", "left_anti")
    # distinct (repository, blob) pairs first: that shuffle spreads a huge
    # repository over many tasks, and its list is then built from each id once
    pairs = files.select("repository_id", "blob_id").distinct()
    return (pairs.groupBy("repository_id")
            .agg(F.array_sort(F.collect_list("blob_id")).alias("blob_ids"))
            .withColumn("n_blobs", F.size("blob_ids").cast("int")))


def fields_per_project(spark: SparkSession, source, language: str = "Java") -> DataFrame:
    """Field declarations per repository over main Java files, zeros included."""
    return _count_in_main_files(History.of(spark, source), FIELDS, "fields", language)


def keyword_use_per_project(spark: SparkSession, source, language: str = "Java",
                            keyword: str = "public") -> DataFrame:
    """Nodes whose token equals ``keyword`` per repository over main files, zeros included."""
    return _count_in_main_files(History.of(spark, source), keyword_path(keyword), "uses", language)


def public_methods_per_project(spark: SparkSession, source, language: str = "Java") -> DataFrame:
    """Public method declarations per repository over main Java files; zero sums left out."""
    counts = _count_in_main_files(History.of(spark, source), PUBLIC_METHODS, "public_methods", language)
    return counts.filter(F.col("public_methods") > 0)


def varargs_per_project_year(spark: SparkSession, source, language: str = "Java") -> DataFrame:
    """Varargs parameters in main Java files, per repository and the year whose last
    commit is the latest main commit (ties at the year's last instant all count)."""
    h = History.of(spark, source)
    history = (nav.main_history(h)
               .select("repository_id", "hash", "index", "committer_date",
                       utc_year("committer_date").alias("year")))
    year_last = history.groupBy("repository_id", "year").agg(F.max("committer_date").alias("__last"))
    latest = nav.latest_commits(h).withColumnRenamed("commit_hash", "hash")
    tip_year = (history.filter(F.col("index") == 0)
                .join(latest, ["repository_id", "hash"], "left_semi")
                .join(year_last, ["repository_id", "year"])
                .filter(F.col("committer_date") == F.col("__last"))
                .select("repository_id", "year").distinct())
    files = _lang_main_files(h, [language])
    selected = select_nodes(h.nodes, VARARGS, within=files)
    counts = _sum_per_repository(files, count_per_blob(selected), "varargs")
    return tip_year.join(counts, "repository_id").select("repository_id", "year", "varargs")


def _field_type_tokens(h: History, files: DataFrame) -> DataFrame:
    selected = union_nodes(select_nodes(h.nodes, PRIMITIVE_FIELD_TYPES, within=files),
                           select_nodes(h.nodes, NAMED_FIELD_TYPES, within=files))
    return selected.groupBy("blob_id", "token").agg(F.count(F.lit(1)).alias("n"))


def attribute_count_per_type(spark: SparkSession, source, language: str = "Java") -> DataFrame:
    """Field type nodes per repository and type name over main Java files, long form."""
    h = History.of(spark, source)
    files = _lang_main_files(h, [language])
    per_blob = _field_type_tokens(h, files)
    return (files.select("repository_id", "blob_id").join(per_blob, "blob_id")
            .groupBy("repository_id", "token")
            .agg(F.sum("n").cast("long").alias("attributes")))


def attribute_types_per_project(spark: SparkSession, source, language: str = "Java") -> DataFrame:
    """The set of field type names per repository over main Java files."""
    counts = attribute_count_per_type(spark, source, language)
    return (counts.groupBy("repository_id")
            .agg(F.array_sort(F.collect_set("token")).alias("types")))


def _head_selection(h: History, language: str, steps) -> tuple[DataFrame, DataFrame]:
    files = nav.head_files(h).filter(F.col("lang") == language)
    selected = select_nodes(h.nodes, steps, within=files)
    return files.select("repository_id", "blob_id", "path"), selected


def _head_tokens(h: History, language: str, steps) -> DataFrame:
    files, selected = _head_selection(h, language, steps)
    return files.join(tokens_per_blob(selected), "blob_id").select(
        "repository_id", "blob_id", "path", "tokens")


def _head_counts(h: History, language: str, steps, out: str) -> DataFrame:
    files, selected = _head_selection(h, language, steps)
    return (files.join(count_per_blob(selected), "blob_id")
            .select("repository_id", "blob_id", "path", F.col("n").cast("int").alias(out))
            .orderBy(F.desc(out), F.asc("blob_id")))


def methods_per_blob(spark: SparkSession, source) -> DataFrame:
    """Per Python HEAD file, names and number of methods defined directly in class bodies."""
    tokens = _head_tokens(History.of(spark, source), "Python", CLASS_METHODS)
    return tokens.withColumn("method_amount", F.size("tokens").cast("int"))


def call_argument_tokens(spark: SparkSession, source) -> DataFrame:
    """Per Python HEAD file, tokens of arguments passed in function calls."""
    return _head_tokens(History.of(spark, source), "Python", CALL_ARGUMENTS)


def declared_argument_tokens(spark: SparkSession, source) -> DataFrame:
    """Per Python HEAD file, tokens of arguments declared inside function definitions."""
    return _head_tokens(History.of(spark, source), "Python", DECLARED_ARGUMENTS)


def default_arguments_per_blob(spark: SparkSession, source) -> DataFrame:
    """Per Python HEAD file, literal default argument values in function definitions."""
    counts = _head_counts(History.of(spark, source), "Python", DEFAULT_ARGUMENTS, "num_default_args")
    return counts


def lambdas_per_blob(spark: SparkSession, source) -> DataFrame:
    """Per Python HEAD file, the number of lambda functions, most first."""
    return _head_counts(History.of(spark, source), "Python", LAMBDAS, "lambda_functions")


def private_methods_per_blob(spark: SparkSession, source) -> DataFrame:
    """Per Java HEAD file, private modifiers on method declarations, most first."""
    return _head_counts(History.of(spark, source), "Java", PRIVATE_METHOD_MODIFIERS, "private_methods")


def comment_lines_per_blob(spark: SparkSession, source) -> DataFrame:
    """Per Java HEAD file, the number of line comments, most first."""
    return _head_counts(History.of(spark, source), "Java", LINE_COMMENTS, "commented_lines")


def unparsed_blobs(spark: SparkSession, source, languages=("Java", "Python")) -> DataFrame:
    """Main Java and Python files whose content has no syntax tree."""
    h = History.of(spark, source)
    files = _lang_main_files(h, languages)
    return (files.join(h.nodes.select("blob_id"), "blob_id", "left_anti")
            .select("repository_id", "path", "commit_hash", "blob_id", "lang"))


def node_type_histogram(spark: SparkSession, source) -> DataFrame:
    """Nodes, blobs and nodes with a token per node type over all parsed files."""
    h = History.of(spark, source)
    return (h.nodes.groupBy("type")
            .agg(F.count(F.lit(1)).alias("nodes"),
                 F.count_distinct("blob_id").alias("blobs"),
                 F.count("token").alias("with_token")))


def tree_depth_per_blob(spark: SparkSession, source) -> DataFrame:
    """Size, roots, leaves and depth of every parsed blob's syntax tree.

    The number of proper ancestors of a node is the number of subtrees open at
    its position: a +1 event at every ``pre`` and a -1 event after every
    ``last``, summed over the events before the node in document order.  The
    sum runs as a chunked scan, so no pair of nodes is formed and a huge blob
    is spread over several tasks.
    """
    h = History.of(spark, source)
    n = h.nodes.select("blob_id", "pre", "last")
    opens = n.select("blob_id", F.col("pre").alias("pos"), F.lit(1).alias("kind"), F.lit(1).alias("v"))
    closes = n.select("blob_id", F.greatest("last", "pre").alias("pos"), F.lit(2).alias("kind"),
                      F.lit(-1).alias("v"))
    events = opens.unionByName(closes)
    scanned = exclusive_running(events, "blob_id", "pos", ["pos", "kind"], "v", "__open", how="sum")
    depth = (scanned.filter(F.col("kind") == 1)
             .groupBy("blob_id").agg(F.max("__open").cast("int").alias("depth")))
    sizes = (h.nodes.groupBy("blob_id")
             .agg(F.count(F.lit(1)).alias("nodes"),
                  F.count(F.when(F.col("parent").isNull(), 1)).alias("roots"),
                  F.count(F.when(F.col("last") == F.col("pre"), 1)).alias("leaves")))
    return sizes.join(depth, "blob_id").select("blob_id", "nodes", "roots", "depth", "leaves")


def methods_per_class(spark: SparkSession, source) -> DataFrame:
    """Method declarations and fields directly inside each Java type declaration."""
    h = History.of(spark, source)
    members = (h.nodes.filter(F.col("type").isin("MethodDeclaration", "FieldDeclaration")
                              & F.col("parent").isNotNull())
               .groupBy("blob_id", F.col("parent").alias("pre"))
               .agg(F.count(F.when(F.col("type") == "MethodDeclaration", 1)).alias("methods"),
                    F.count(F.when(F.col("type") == "FieldDeclaration", 1)).alias("fields")))
    classes = (h.nodes.filter(F.col("type") == "TypeDeclaration")
               .select("blob_id", "pre", F.col("token").alias("class_name")))
    return (classes.join(members, ["blob_id", "pre"], "left")
            .select("blob_id", "pre", "class_name",
                    F.coalesce("methods", F.lit(0)).cast("long").alias("methods"),
                    F.coalesce("fields", F.lit(0)).cast("long").alias("fields")))


def approx_top_tokens(spark: SparkSession, source, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty tokens with their counts.

    Counts are exact (a map-side combined aggregation, one row per distinct
    token after the shuffle), which is within any approximation bound; the
    top ``k`` is taken with a bounded heap per partition.
    """
    h = History.of(spark, source)
    tokens = h.nodes.filter(F.col("token").isNotNull() & (F.col("token") != ""))
    return (tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("token")).limit(k))


def select_nodes_query(spark: SparkSession, source, steps=PUBLIC_METHODS) -> DataFrame:
    """Nodes selected by a path of typed steps over all parsed files (default:
    method declarations with a public modifier)."""
    h = History.of(spark, source)
    return select_nodes(h.nodes, steps).select("blob_id", "pre", "last", "parent", "type", "token", "roles")


# Reference SQL: the node tests written as plain joins over (blob_id, pre).

_JAVA_FILES = MAIN_FILES + """,
java_files AS (SELECT * FROM main_files WHERE lang = 'Java')"""


def _per_repo_sum_sql(per_blob_sql: str, out: str, keep_zero: bool = True) -> str:
    having = "" if keep_zero else f" HAVING sum(coalesce(b.n, 0)) > 0"
    return ("WITH " + _JAVA_FILES + f""",
per_blob AS ({per_blob_sql})
SELECT f.repository_id, CAST(sum(coalesce(b.n, 0)) AS BIGINT) AS {out}
FROM java_files f LEFT JOIN per_blob b ON f.blob_id = b.blob_id
GROUP BY f.repository_id{having}""")


LARGEST_PROJECTS_BY_NODES_SQL = "WITH " + MAIN_FILES + """,
per_blob AS (SELECT blob_id, count(*) AS n FROM nodes GROUP BY 1)
SELECT f.repository_id, CAST(sum(coalesce(b.n, 0)) AS BIGINT) AS nodes
FROM main_files f LEFT JOIN per_blob b ON f.blob_id = b.blob_id
WHERE f.lang IN ('Python', 'Java') GROUP BY 1 ORDER BY nodes DESC, repository_id LIMIT 5"""

INVALID_FILES_PER_PROJECT_SQL = "WITH " + MAIN_FILES + """
SELECT repository_id, list_sort(list(DISTINCT blob_id)) AS blob_ids,
       CAST(count(DISTINCT blob_id) AS INTEGER) AS n_blobs
FROM main_files WHERE lang = 'Python' GROUP BY 1"""

FIELDS_PER_PROJECT_SQL = _per_repo_sum_sql(
    "SELECT blob_id, count(*) AS n FROM nodes WHERE type = 'FieldDeclaration' GROUP BY 1", "fields")

KEYWORD_USE_PER_PROJECT_SQL = _per_repo_sum_sql(
    "SELECT blob_id, count(*) AS n FROM nodes WHERE token = 'public' GROUP BY 1", "uses")

PUBLIC_METHODS_PER_PROJECT_SQL = _per_repo_sum_sql(
    """SELECT m.blob_id, count(*) AS n FROM nodes m WHERE m.type = 'MethodDeclaration'
       AND EXISTS (SELECT 1 FROM nodes c WHERE c.blob_id = m.blob_id AND c.parent = m.pre
                   AND c.type = 'Modifier' AND c.token = 'public') GROUP BY 1""",
    "public_methods", keep_zero=False)

_VARARGS_PER_BLOB = """SELECT s.blob_id, count(*) AS n FROM nodes s JOIN nodes p
  ON p.blob_id = s.blob_id AND p.pre = s.parent AND p.type = 'MethodDeclaration'
  WHERE s.type = 'SingleVariableDeclaration'
    AND list_contains(s.props, {'key': 'varargs', 'value': 'true'}) GROUP BY 1"""

VARARGS_PER_PROJECT_YEAR_SQL = "WITH " + _JAVA_FILES + f""",
per_blob AS ({_VARARGS_PER_BLOB}),
counts AS (
  SELECT f.repository_id, CAST(sum(coalesce(b.n, 0)) AS BIGINT) AS varargs
  FROM java_files f LEFT JOIN per_blob b ON f.blob_id = b.blob_id GROUP BY 1),
yl AS (SELECT repository_id, CAST(year(committer_date AT TIME ZONE 'UTC') AS INTEGER) AS year,
              max(committer_date) AS last FROM main_history GROUP BY 1, 2),
tip AS (SELECT DISTINCT m.repository_id, y.year FROM main_history m
        JOIN latest l ON l.repository_id = m.repository_id AND l.commit_hash = m.hash
        JOIN yl y ON y.repository_id = m.repository_id
         AND y.year = CAST(year(m.committer_date AT TIME ZONE 'UTC') AS INTEGER)
        WHERE m."index" = 0 AND m.committer_date = y.last)
SELECT t.repository_id, t.year, c.varargs FROM tip t JOIN counts c USING (repository_id)"""

_FIELD_TYPE_NODES = """field_type_nodes AS (
  SELECT DISTINCT x.blob_id, x.pre, x.token FROM nodes x
  WHERE x.token IS NOT NULL AND (
    (x.type = 'PrimitiveType' AND EXISTS (
       SELECT 1 FROM nodes a WHERE a.blob_id = x.blob_id AND a.type = 'FieldDeclaration'
         AND a.pre < x.pre AND x.pre <= a.last))
    OR (x.type = 'SimpleName' AND EXISTS (
       SELECT 1 FROM nodes p JOIN nodes a ON a.blob_id = p.blob_id
       WHERE p.blob_id = x.blob_id AND p.pre = x.parent AND p.type = 'SimpleType'
         AND a.type = 'FieldDeclaration' AND a.pre < p.pre AND p.pre <= a.last))))"""

ATTRIBUTE_COUNT_PER_TYPE_SQL = "WITH " + _JAVA_FILES + ", " + _FIELD_TYPE_NODES + """
SELECT f.repository_id, n.token, count(*) AS attributes
FROM java_files f JOIN field_type_nodes n ON f.blob_id = n.blob_id GROUP BY 1, 2"""

ATTRIBUTE_TYPES_PER_PROJECT_SQL = "WITH " + _JAVA_FILES + ", " + _FIELD_TYPE_NODES + """
SELECT f.repository_id, list_sort(list(DISTINCT n.token)) AS types
FROM java_files f JOIN field_type_nodes n ON f.blob_id = n.blob_id GROUP BY 1"""


def _head_sql(language: str, selected_sql: str, tail: str) -> str:
    return ("WITH " + HEAD_FILES + f""",
files AS (SELECT * FROM head_files WHERE lang = '{language}'),
selected AS ({selected_sql})
SELECT f.repository_id, f.blob_id, f.path, {tail}
FROM files f JOIN selected s ON f.blob_id = s.blob_id
GROUP BY f.repository_id, f.blob_id, f.path""")


def _tokens_tail() -> str:
    return "list(coalesce(s.token, '') ORDER BY s.pre) AS tokens"


METHODS_PER_BLOB_SQL = _head_sql("Python", """
  SELECT x.* FROM nodes x JOIN nodes p ON p.blob_id = x.blob_id AND p.pre = x.parent
  WHERE p.type = 'ClassDef.body' AND list_has_all(x.roles, ['Function', 'Declaration', 'Identifier'])""",
    _tokens_tail() + ", CAST(count(*) AS INTEGER) AS method_amount")

CALL_ARGUMENT_TOKENS_SQL = _head_sql("Python", """
  SELECT x.* FROM nodes x JOIN nodes p ON p.blob_id = x.blob_id AND p.pre = x.parent
  WHERE list_contains(x.roles, 'Argument') AND list_has_all(p.roles, ['Function', 'Call'])""",
    _tokens_tail())

DECLARED_ARGUMENT_TOKENS_SQL = _head_sql("Python", """
  SELECT x.* FROM nodes x WHERE list_has_all(x.roles, ['Argument', 'Identifier'])
    AND EXISTS (SELECT 1 FROM nodes a WHERE a.blob_id = x.blob_id AND a.type = 'FunctionDef'
                AND a.pre < x.pre AND x.pre <= a.last)""", _tokens_tail())

DEFAULT_ARGUMENTS_PER_BLOB_SQL = _head_sql("Python", """
  SELECT x.* FROM nodes x JOIN nodes p ON p.blob_id = x.blob_id AND p.pre = x.parent
  WHERE list_contains(x.roles, 'Literal') AND p.type = 'arguments.defaults'
    AND EXISTS (SELECT 1 FROM nodes a WHERE a.blob_id = p.blob_id AND a.type = 'FunctionDef'
                AND a.pre < p.pre AND p.pre <= a.last)""",
    "CAST(count(*) AS INTEGER) AS num_default_args")

LAMBDAS_PER_BLOB_SQL = _head_sql("Python", """
  SELECT x.* FROM nodes x WHERE x.type = 'Lambda'
    AND list_has_all(x.roles, ['Function', 'Declaration'])""",
    "CAST(count(*) AS INTEGER) AS lambda_functions")

PRIVATE_METHODS_PER_BLOB_SQL = _head_sql("Java", """
  SELECT x.* FROM nodes x JOIN nodes p ON p.blob_id = x.blob_id AND p.pre = x.parent
  WHERE x.type = 'Modifier' AND x.token = 'private' AND p.type = 'MethodDeclaration'""",
    "CAST(count(*) AS INTEGER) AS private_methods")

COMMENT_LINES_PER_BLOB_SQL = _head_sql("Java", """
  SELECT x.* FROM nodes x WHERE x.type = 'LineComment' AND list_contains(x.roles, 'Comment')""",
    "CAST(count(*) AS INTEGER) AS commented_lines")

UNPARSED_BLOBS_SQL = "WITH " + MAIN_FILES + """
SELECT repository_id, path, commit_hash, blob_id, lang FROM main_files
WHERE lang IN ('Java', 'Python') AND blob_id NOT IN (SELECT blob_id FROM nodes)"""

NODE_TYPE_HISTOGRAM_SQL = """
SELECT type, count(*) AS nodes, count(DISTINCT blob_id) AS blobs, count(token) AS with_token
FROM nodes GROUP BY type"""

TREE_DEPTH_PER_BLOB_SQL = """
WITH anc AS (
  SELECT x.blob_id, x.pre, count(a.pre) AS n FROM nodes x LEFT JOIN nodes a
    ON a.blob_id = x.blob_id AND a.pre < x.pre AND x.pre <= a.last
  GROUP BY 1, 2)
SELECT n.blob_id, count(*) AS nodes, count(*) FILTER (WHERE n.parent IS NULL) AS roots,
       (SELECT CAST(max(anc.n) AS INTEGER) FROM anc WHERE anc.blob_id = n.blob_id) AS depth,
       count(*) FILTER (WHERE n.last = n.pre) AS leaves
FROM nodes n GROUP BY n.blob_id"""

METHODS_PER_CLASS_SQL = """
SELECT t.blob_id, t.pre, t.token AS class_name,
  (SELECT count(*) FROM nodes c WHERE c.blob_id = t.blob_id AND c.parent = t.pre
     AND c.type = 'MethodDeclaration') AS methods,
  (SELECT count(*) FROM nodes c WHERE c.blob_id = t.blob_id AND c.parent = t.pre
     AND c.type = 'FieldDeclaration') AS fields
FROM nodes t WHERE t.type = 'TypeDeclaration'"""
