"""Report forms of the named queries: the scalar each question reports, and
the wide (pivoted) tables of the original reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetrail.operators.pivot import wide
from codetrail.plans import activity, databases, licenses, languages, syntax

MONTHS = list(range(1, 13))


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def projects_multi_language_count(spark: SparkSession, source) -> DataFrame:
    """Number of repositories whose main files use more than one language."""
    return _count(languages.projects_multi_language(spark, source), "repositories")


def projects_using_language_count(spark: SparkSession, source, language: str = "Gradle") -> DataFrame:
    """Number of repositories with a main file in ``language``."""
    return _count(languages.projects_using_language(spark, source, language), "repositories")


def lang_projects_active_in_year_count(spark: SparkSession, source, language: str = "Java",
                                       year: int = 2015) -> DataFrame:
    """Number of language repositories active in ``year``."""
    return _count(activity.lang_projects_active_in_year(spark, source, language, year), "repositories")


def fix_commits_touching_lang_count(spark: SparkSession, source, language: str = "Java") -> DataFrame:
    """Number of latest main commits mentioning fix that touch ``language`` files."""
    return _count(activity.fix_commits_touching_lang(spark, source, language), "commits")


def projects_multi_license_count(spark: SparkSession, source) -> DataFrame:
    """Number of repositories whose main license files carry several labels."""
    return _count(licenses.projects_multi_license(spark, source), "repositories")


def commits_per_committer_month_wide(spark: SparkSession, source, year: int = 2017) -> DataFrame:
    """Commits per repository and committer e-mail, one column per month 1..12."""
    long = activity.commits_per_committer_month(spark, source, year)
    return wide(long, ["repository_id", "committer_email"], "month", "commits", MONTHS)


def lang_project_commits_by_year_wide(spark: SparkSession, source, language: str = "Java") -> DataFrame:
    """Latest main commits per language repository, one column per year present."""
    long = activity.lang_project_commits_by_year(spark, source, language)
    return wide(long, ["repository_id"], "year", "commits")


def database_use_by_language_wide(spark: SparkSession, source) -> DataFrame:
    """Main files per language, one column per database label found."""
    long = databases.database_use_by_language(spark, source)
    return wide(long, ["lang"], "database", "files")


def varargs_per_project_year_wide(spark: SparkSession, source, language: str = "Java") -> DataFrame:
    """Varargs parameters per repository, one column per year."""
    long = syntax.varargs_per_project_year(spark, source, language)
    return wide(long, ["repository_id"], "year", "varargs")
