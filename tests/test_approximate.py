"""Approximate queries stay inside their stated error bounds; the classifier
is measured on held-out files."""

import math

import pytest

from codetrail.plans import activity, classifier, languages, syntax

from compare import duck
from random_history import history_of, random_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_authors_within_five_percent(spark, folder):
    exact = dict(duck(folder).execute(
        "SELECT CAST(year(committer_date AT TIME ZONE 'UTC') AS INTEGER), "
        "count(DISTINCT lower(trim(author_email))) FROM commits GROUP BY 1").fetchall())
    got = dict(activity.approx_distinct_authors_per_year(spark, folder).collect())
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


def test_size_quantiles_rank_error_within_one_percent(spark, folder):
    rows = duck(folder).execute("""
        WITH u AS (SELECT DISTINCT repository_id FROM repositories WHERE len(urls) > 0),
        l AS (SELECT repository_id, min(hash) h FROM commits WHERE reference_name = 'refs/heads/master'
              AND "index" = 0 AND repository_id IN (SELECT * FROM u) GROUP BY 1)
        SELECT t.lang, b.size FROM tree_entries t JOIN l ON t.repository_id = l.repository_id
          AND t.commit_hash = l.h JOIN blobs b ON b.blob_id = t.blob_id WHERE t.lang IS NOT NULL""").fetchall()
    sizes = {}
    for lang, size in rows:
        sizes.setdefault(lang, []).append(size)
    for r in languages.approx_blob_size_quantiles(spark, folder).collect():
        values = sorted(sizes[r.lang])
        assert r.files == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * len(values), 1)


def test_top_tokens_counts(spark, folder):
    exact = duck(folder).execute(
        "SELECT token, count(*) FROM nodes WHERE token IS NOT NULL AND token <> '' "
        "GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20").fetchall()
    assert [tuple(r) for r in syntax.approx_top_tokens(spark, folder).collect()] == exact


def test_language_classifier_held_out_accuracy(spark, data_root):
    predictions = classifier.language_classifier(spark, f"{data_root}/sf0.01")
    acc = classifier.held_out_accuracy(predictions).first()
    assert acc.files > 100 and acc.accuracy >= 0.95
    assert predictions.filter("split = 'unlabelled' AND predicted_lang IS NULL").count() == 0


def test_training_sample_is_bounded_per_language_and_repeatable(spark):
    files = spark.createDataFrame([(f"{i}.x", f"b{i}", "Java" if i % 3 else "Shell") for i in range(30)], "path string, blob_id string, lang string")
    first, again = (set(map(tuple, classifier.training_sample(df, 12).collect())) for df in (files, files.repartition(7)))
    assert first == again and sum(lang == "Java" for *_, lang in first) == 12 and sum(lang == "Shell" for *_, lang in first) == 10


def test_lookup_agreement_counts_held_out_files(spark):
    """Made-up files: every .java is Java but for one label; names with an unknown extension can't be labelled."""
    rows = [(f"{i}.java", f"b{i}", "Java") for i in range(200)] + [("odd.java", "odd", "Shell")] + [(f"f.u{i}", f"u{i}", "Rare") for i in range(40)]
    tables = dict.fromkeys(random_rows(1), []) | {"tree_entries": [("r", "c", *row) for row in rows]}
    h = history_of(spark, tables)
    held = {r.blob_id for r in h.tree_entries.filter(classifier.held_out()).collect()}
    found = {r.lang: tuple(r)[1:] for r in classifier.language_lookup_agreement(spark, h).collect()}
    java, rare = (sum(blob in held for _, blob, lang in rows if lang == name) for name in ("Java", "Rare"))
    assert found["Java"] == (java, java, 0) and found["Rare"] == (rare, 0, rare)
    assert found.get("Shell") == ((1, 0, 0) if "odd" in held else None)
