"""Navigation over history: repositories, references, commits, files.

The building blocks every query shares.  They are written with semi joins so
that repeated rows on the filtering side (a repository listed twice, a commit
row present twice) never multiply rows, and they keep only the columns the
caller names so Parquet scans read little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codetrail.session import MOST_SENT, stored
from codetrail.sources.history import History

MAIN_BRANCH = "refs/heads/master"
HEAD = "HEAD"


def url_repositories(h: History) -> DataFrame:
    """Ids of repositories whose urls list is non-null and non-empty (may repeat)."""
    return (h.repositories
            .filter(F.coalesce(F.size("urls"), F.lit(0)) > 0)
            .select("repository_id"))


def known_repositories(h: History) -> DataFrame:
    """Ids of repositories listed in repositories (may repeat)."""
    return h.repositories.select("repository_id")


def references(h: History, url_only: bool = False) -> DataFrame:
    """References (branches, tags, HEAD) of listed repositories, or of URL repositories."""
    repos = url_repositories(h) if url_only else known_repositories(h)
    return h.refs.join(repos, "repository_id", "left_semi")


def named_references(h: History, name: str, url_only: bool = False) -> DataFrame:
    """The references called exactly ``name`` (``HEAD``, a branch, a tag)."""
    return references(h, url_only).filter(F.col("name") == name)


def reference_commits(h: History, reference: str, url_only: bool = True) -> DataFrame:
    """All commits rows of one reference name, for URL repositories or all listed ones.

    Rows repeat where the input repeats them; callers count distinct hashes or
    call :func:`distinct_commits`.
    """
    repos = url_repositories(h) if url_only else known_repositories(h)
    return (h.commits
            .filter(F.col("reference_name") == reference)
            .join(repos, "repository_id", "left_semi"))


def main_history(h: History, main: str = MAIN_BRANCH, url_only: bool = True) -> DataFrame:
    """Commits of the main branch of repositories having a URL."""
    return reference_commits(h, main, url_only)


def distinct_commits(commits: DataFrame) -> DataFrame:
    """One row per (repository_id, hash).

    Used on rows of one reference, where rows equal in (repository, reference,
    hash) are copies, so the surviving row does not depend on the choice.
    """
    return commits.dropDuplicates(["repository_id", "hash"])


def latest_commits(h: History, reference: str = MAIN_BRANCH, url_only: bool = True) -> DataFrame:
    """The index-0 commit of ``reference`` per repository: (repository_id, commit_hash).

    One row per repository (the smallest hash should the input name several).
    """
    return (reference_commits(h, reference, url_only)
            .filter(F.col("index") == 0)
            .groupBy("repository_id")
            .agg(F.min("hash").alias("commit_hash")))


def files_at(h: History, commits: DataFrame) -> DataFrame:
    """Tree entries of the given (repository_id, commit_hash) commits, each entry once.

    Further columns of ``commits`` are kept.  Rows that name a path of a commit
    with different contents are conflicts, which ``validate_history`` sets aside.
    """
    return h.tree_entries.join(commits, ["repository_id", "commit_hash"]).distinct()


def likely_among(rows: DataFrame, wanted: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` without nearly all whose ``key`` is not in ``wanted``, for an exact join to follow.

    The hashes of the wanted keys, eight bytes each, are stored and counted first.
    Unless there are very many, every executor gets them and leaves out other
    rows where they are read; the exact join then shuffles the rest only.
    """
    key_hash = F.xxhash64(*key)
    hashes = stored(wanted.select(key_hash.alias("key_hash")), "wanted_keys")
    if hashes.count() > MOST_SENT:
        return rows
    return rows.join(F.broadcast(hashes), key_hash == F.col("key_hash"), "left_semi")


def files_at_latest(h: History, latest: DataFrame) -> DataFrame:
    """:func:`files_at` for one commit per repository, a small part of all entries."""
    near = likely_among(h.tree_entries, latest, ["repository_id", "commit_hash"])
    return files_at(h.replace(tree_entries=near), latest)


def main_files(h: History, main: str = MAIN_BRANCH, url_only: bool = True) -> DataFrame:
    """Files at the latest main-branch commit of every repository having a URL.

    Columns repository_id, commit_hash, path, blob_id, lang; one row per
    (repository_id, path).  A materialised set carried by ``h`` is used for
    the default branch and URL filter.
    """
    if h.main_files is not None and main == MAIN_BRANCH and url_only:
        return h.main_files.select("repository_id", "commit_hash", "path", "blob_id", "lang")
    return (files_at_latest(h, latest_commits(h, main, url_only))
            .select("repository_id", "commit_hash", "path", "blob_id", "lang"))


def head_commits(h: History, head: str = HEAD) -> DataFrame:
    """Commits of the HEAD reference of listed repositories, one row per (repository_id, hash)."""
    return distinct_commits(reference_commits(h, head, url_only=False))


def head_files(h: History, head: str = HEAD) -> DataFrame:
    """Files at the index-0 HEAD commit, each blob once.

    A blob found at several paths keeps the entry with the smallest
    (repository_id, commit_hash, path).  The choice is an aggregate, so a blob
    shared by a third of all trees is still combined map-side first.
    """
    if h.head_files is not None and head == HEAD:
        return h.head_files.select("repository_id", "commit_hash", "path", "blob_id", "lang")
    entries = files_at_latest(h, latest_commits(h, head, url_only=False))
    first = F.min(F.struct("repository_id", "commit_hash", "path", "lang")).alias("e")
    return (entries.groupBy("blob_id").agg(first)
            .select("e.repository_id", "e.commit_hash", "e.path", "blob_id", "e.lang"))


def language_repositories(files: DataFrame, language: str) -> DataFrame:
    """Ids of repositories with at least one of ``files`` in ``language`` (may repeat)."""
    return files.filter(F.col("lang") == language).select("repository_id")


def with_content(files: DataFrame, h: History) -> DataFrame:
    """Attach blob content to files by blob_id; a missing blob gives null content."""
    return files.join(h.blobs.select("blob_id", "content"), "blob_id", "left")
