"""License questions: label per file content and per repository."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetrail.functions.licenses import LICENSES, UNKNOWN_LICENSE, is_license_path, license_label
from codetrail.operators import navigation as nav
from codetrail.plans.sql_parts import MAIN_FILES, MAIN_HISTORY, text
from codetrail.sources.history import History


def file_licenses(spark: SparkSession, source) -> DataFrame:
    """License label of every distinct file content."""
    h = History.of(spark, source)
    return h.blobs.select("blob_id", license_label("content").alias("license"))


def _license_case(col: str) -> str:
    t = text(col)
    parts = []
    for label, phrase, version in LICENSES:
        cond = f"contains({t}, '{phrase}')"
        if version:
            cond += f" AND contains({t}, '{version}')"
        parts.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(parts) + f" ELSE '{UNKNOWN_LICENSE}' END"


FILE_LICENSES_SQL = f"SELECT blob_id, {_license_case('content')} AS license FROM blobs"


def license_files(h: History, files: DataFrame) -> DataFrame:
    """License files among ``files`` with the label of their blob (missing blob = null content).

    Blobs are labelled where they are read; only known labels are joined, not contents.
    """
    labels = h.blobs.select("blob_id", license_label("content").alias("license")).filter(F.col("license") != UNKNOWN_LICENSE)
    return (files.filter(is_license_path("path")).join(labels, "blob_id", "left")
            .withColumn("license", F.coalesce("license", F.lit(UNKNOWN_LICENSE))))


LICENSE_FILES_SQL = MAIN_FILES + f""",
license_files AS (
  SELECT f.repository_id, f.path, f.blob_id, {_license_case('b.content')} AS license
  FROM main_files f LEFT JOIN blobs b ON f.blob_id = b.blob_id
  WHERE contains(f.path, 'LICENSE') OR contains(f.path, 'license') OR contains(f.path, 'License'))"""


def most_used_licenses(spark: SparkSession, source, n: int = 5, ascending: bool = False) -> DataFrame:
    """The ``n`` most frequent license labels among main license files.

    ``ascending=True`` orders by count upwards, as the original question's
    program did (it showed the least used).
    """
    h = History.of(spark, source)
    counts = (license_files(h, nav.main_files(h))
              .groupBy("license").agg(F.count(F.lit(1)).alias("files")))
    order = F.asc("files") if ascending else F.desc("files")
    return counts.orderBy(order, F.asc("license")).limit(n)


MOST_USED_LICENSES_SQL = "WITH " + LICENSE_FILES_SQL + """
SELECT license, count(*) AS files FROM license_files GROUP BY license
ORDER BY files DESC, license LIMIT 5"""


def projects_multi_license(spark: SparkSession, source, include_unknown: bool = True) -> DataFrame:
    """Repositories whose main license files carry more than one distinct label."""
    h = History.of(spark, source)
    lic = license_files(h, nav.main_files(h))
    if not include_unknown:
        lic = lic.filter(F.col("license") != UNKNOWN_LICENSE)
    return (lic.groupBy("repository_id")
            .agg(F.array_sort(F.collect_set("license")).alias("licenses"))
            .filter(F.size("licenses") > 1))


PROJECTS_MULTI_LICENSE_SQL = "WITH " + LICENSE_FILES_SQL + """
SELECT repository_id, list_sort(list(DISTINCT license)) AS licenses FROM license_files
GROUP BY repository_id HAVING count(DISTINCT license) > 1"""


def license_changes_over_history(spark: SparkSession, source) -> DataFrame:
    """Main commits at which a repository's set of license labels changed.

    The label of each license blob is computed once per blob (not per tree
    entry); sets are built per commit and compared with the first parent's.
    """
    h = History.of(spark, source)
    history = nav.distinct_commits(nav.main_history(h)).select(
        "repository_id", "hash", "committer_date", F.get(F.col("parents"), 0).alias("parent_hash"))
    keys = history.select("repository_id", F.col("hash").alias("commit_hash"))
    entries = (h.tree_entries.filter(is_license_path("path"))
               .join(keys, ["repository_id", "commit_hash"], "left_semi"))
    labels = (h.blobs.join(entries.select("blob_id"), "blob_id", "left_semi")
              .select("blob_id", license_label("content").alias("license")))
    labelled = (entries.join(labels, "blob_id", "left")
                .withColumn("license", F.coalesce("license", F.lit(UNKNOWN_LICENSE))))
    sets = (labelled.groupBy("repository_id", F.col("commit_hash").alias("hash"))
            .agg(F.array_sort(F.collect_set("license")).alias("licenses")))
    empty = F.array().cast("array<string>")
    with_sets = (history.join(sets, ["repository_id", "hash"], "left")
                 .withColumn("licenses", F.coalesce("licenses", empty)))
    parent_sets = with_sets.select("repository_id", F.col("hash").alias("parent_hash"),
                                   F.col("licenses").alias("previous_licenses"))
    return (with_sets.join(parent_sets, ["repository_id", "parent_hash"], "left")
            .withColumn("previous_licenses", F.coalesce("previous_licenses", empty))
            .filter(F.col("licenses") != F.col("previous_licenses"))
            .select("repository_id", "hash", "committer_date", "licenses", "previous_licenses"))


LICENSE_CHANGES_OVER_HISTORY_SQL = "WITH " + MAIN_HISTORY + f""",
d AS (SELECT DISTINCT repository_id, hash, committer_date, parents[1] AS parent_hash FROM main_history),
lic AS (
  SELECT t.repository_id, t.commit_hash, {_license_case('b.content')} AS license
  FROM tree_entries t LEFT JOIN blobs b ON t.blob_id = b.blob_id
  WHERE contains(t.path, 'LICENSE') OR contains(t.path, 'license') OR contains(t.path, 'License')),
sets AS (
  SELECT d.repository_id, d.hash, d.committer_date, d.parent_hash,
         coalesce((SELECT list_sort(list(DISTINCT license)) FROM lic
                   WHERE lic.repository_id = d.repository_id AND lic.commit_hash = d.hash),
                  []::VARCHAR[]) AS licenses
  FROM d)
SELECT s.repository_id, s.hash, s.committer_date, s.licenses,
       coalesce(p.licenses, []::VARCHAR[]) AS previous_licenses
FROM sets s LEFT JOIN sets p ON s.repository_id = p.repository_id AND s.parent_hash = p.hash
WHERE s.licenses <> coalesce(p.licenses, []::VARCHAR[])"""
