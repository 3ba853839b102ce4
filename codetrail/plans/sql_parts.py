"""Shared pieces of the DuckDB reference SQL used to test the queries.

The SQL runs over views named after the six tables.  Each query module
builds its own reference statement from these pieces.
"""

URL_REPOS = """url_repos AS (
  SELECT DISTINCT repository_id FROM repositories WHERE len(urls) > 0)"""

MAIN_HISTORY = URL_REPOS + """,
main_history AS (
  SELECT DISTINCT c.* FROM commits c
  WHERE c.reference_name = 'refs/heads/master'
    AND c.repository_id IN (SELECT repository_id FROM url_repos))"""

MAIN_FILES = MAIN_HISTORY + """,
latest AS (
  SELECT repository_id, min(hash) AS commit_hash FROM main_history
  WHERE "index" = 0 GROUP BY repository_id),
main_files AS (
  SELECT t.repository_id, t.commit_hash, t.path, t.blob_id, t.lang
  FROM tree_entries t JOIN latest l
    ON t.repository_id = l.repository_id AND t.commit_hash = l.commit_hash)"""

HEAD_FILES = """head_latest AS (
  SELECT repository_id, min(hash) AS commit_hash FROM commits
  WHERE reference_name = 'HEAD' AND "index" = 0
    AND repository_id IN (SELECT repository_id FROM repositories)
  GROUP BY repository_id),
head_entries AS (
  SELECT t.* FROM tree_entries t JOIN head_latest l
    ON t.repository_id = l.repository_id AND t.commit_hash = l.commit_hash),
head_files AS (
  SELECT repository_id, commit_hash, path, blob_id, lang FROM (
    SELECT *, row_number() OVER (PARTITION BY blob_id
                                 ORDER BY repository_id, commit_hash, path) AS rn
    FROM head_entries) WHERE rn = 1)"""


def utc_year(col: str) -> str:
    return f"CAST(year({col} AT TIME ZONE 'UTC') AS INTEGER)"


def utc_month(col: str) -> str:
    return f"CAST(month({col} AT TIME ZONE 'UTC') AS INTEGER)"


def text(col: str) -> str:
    """Binary content as text for ASCII substring tests."""
    return f"CAST({col} AS VARCHAR)"
