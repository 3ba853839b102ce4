"""Named queries on the hand-made history, with results worked out by hand."""

import pytest

from codetrail.plans import activity, databases, files, languages, licenses, references, syntax

from history_fixture import fixture_history


@pytest.fixture(scope="module")
def h(spark):
    return fixture_history(spark)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_url_filter_and_main_files(h, spark):
    # r1 and r2 have URLs; r3 (empty list) and r4 (null) do not
    got = as_set(languages.most_used_languages(spark, h))
    assert got == {("Java", 3), ("Python", 2), ("Gradle", 1), ("Maven POM", 1), ("Scala", 1)}


def test_languages_sets(h, spark):
    multi = {r.repository_id: list(r.langs) for r in languages.projects_multi_language(spark, h).collect()}
    assert multi == {"r1": ["Gradle", "Java", "Maven POM", "Python", "Scala"], "r2": ["Java", "Python"]}
    using = as_set(languages.projects_using_language(spark, h, "Gradle").select("repository_id"))
    assert using == {("r1",)}


def test_build_systems_cover_sbt_without_language(h, spark):
    got = as_set(languages.java_build_systems(spark, h))
    # r2's build.sbt has no language label and still counts as sbt; r3 has no URL
    assert got == {("Gradle", 1), ("Apache Maven", 1), ("sbt", 2)}


def test_fix_commits_are_case_sensitive_substrings(h, spark):
    got = as_set(activity.fix_commits_touching_lang(spark, h, "Java"))
    # c3 'fix a' is latest; c2 'prefix' is not index 0 on r1 but is r2's latest
    assert got == {("r1", "c3", "fix a"), ("r2", "c2", "prefix")}
    share = {r.year: (r.commits, r.fixes) for r in activity.fix_commit_share_by_year(spark, h).collect()}
    assert share == {2015: (2, 0), 2016: (3, 3)}   # "prefix" contains "fix"


def test_created_year_and_committers(h, spark):
    assert as_set(activity.projects_created_per_year(spark, h)) == {(2015, 2)}
    assert as_set(activity.committers_per_project(spark, h)) == {("r1", 2), ("r2", 2)}


def test_author_tenure_ignores_case_and_spaces_of_emails(h, spark):
    got = as_set(activity.author_tenure_per_project(spark, h).select("repository_id", "author", "days"))
    assert got == {("r1", "ann@x.example", 671), ("r1", "bob@x.example", 0),
                   ("r2", "ann@x.example", 0), ("r2", "bob@x.example", 0)}


def test_scalar_reports(h, spark):
    from codetrail.plans import reports
    one = lambda query: query(spark, h).first()[0]
    assert one(reports.projects_multi_language_count) == 2
    assert one(reports.projects_using_language_count) == 1      # r1 has a Gradle file
    assert one(reports.lang_projects_active_in_year_count) == 2
    assert one(reports.fix_commits_touching_lang_count) == 2
    assert one(reports.projects_multi_license_count) == 1


def test_share_of_test_files(spark):
    # paths made up for the test
    files = spark.createDataFrame(
        [("r", "src/Tests/a.py", "Python"), ("r", "src/latest/b.py", "Python"), ("r", "test", "Python"),
         ("r", "src/Tests/a.py", "Python"), ("r", "spec/x", None)], "repository_id string, path string, lang string")
    assert as_set(languages.test_file_share(files)) == {("r", "Python", 3, 1, 1 / 3), ("r", None, 1, 1, 1.0)}


def test_commits_in_lang_projects_and_total(h, spark):
    assert as_set(activity.commits_in_lang_projects(spark, h, "Shell")) == {("r1", 3)}
    assert activity.commits_in_lang_projects_total(spark, h, "Rust").first()[0] == 0


def test_committer_month_attributes_shared_hash_once(h, spark):
    got = as_set(activity.commits_per_committer_month(spark, h, 2016))
    # c2 appears in r1 (three refs) and r2; it counts once, under r1
    assert got == {("r1", "ann@x.example", 12, 1), ("r1", "BOB@x.example ", 12, 1)}


def test_licenses_first_match_and_unknown(h, spark):
    labels = dict(licenses.file_licenses(spark, h).select("blob_id", "license").collect())
    assert labels["bMIT"] == "MIT"
    assert labels["bAPA"] == "Apache-2.0"
    assert labels["bGPL"] == "GPL-1.0"          # 'Version 1' occurs, and GPL-1.0 is listed first
    assert labels["bNONE"] == "Unknown License"  # null content
    top = as_set(licenses.most_used_licenses(spark, h))
    assert top == {("MIT", 1), ("Apache-2.0", 1), ("GPL-1.0", 1)}
    multi = {r.repository_id: list(r.licenses) for r in licenses.projects_multi_license(spark, h).collect()}
    assert multi == {"r1": ["Apache-2.0", "MIT"]}


def test_database_needles(h, spark):
    tags = {r.blob_id: list(r.databases) for r in databases.file_database_tags(spark, h).collect()}
    assert tags["bDB"] == ["PostgreSQL", "SQLite"]      # 'mongo' alone is no MongoDB
    assert tags["bA"] == ["MongoDB"]
    assert tags["bSh"] == ["MySql"]
    assert tags["bNONE"] == []


def test_syntax_counts_per_repository(h, spark):
    assert as_set(syntax.fields_per_project(spark, h)) == {("r1", 4), ("r2", 2)}
    assert as_set(syntax.keyword_use_per_project(spark, h)) == {("r1", 2), ("r2", 1)}
    assert as_set(syntax.public_methods_per_project(spark, h)) == {("r1", 2), ("r2", 1)}
    assert as_set(syntax.largest_projects_by_nodes(spark, h)) == {("r1", 37), ("r2", 12)}
    counts = as_set(syntax.attribute_count_per_type(spark, h))
    assert counts == {("r1", "int", 2), ("r1", "String", 2), ("r2", "int", 1), ("r2", "String", 1)}


def test_fields_zero_for_unparsed_java(spark, h):
    # r1's older tree is not at the latest commit; a Java file without nodes gives zero
    hist = h.replace(nodes=h.nodes.filter("blob_id != 'bJ1'"))
    assert as_set(syntax.fields_per_project(spark, hist)) == {("r1", 0), ("r2", 0)}
    assert syntax.public_methods_per_project(spark, hist).count() == 0


def test_varargs_tie_at_year_end(h, spark):
    # c3 and c2 share the last instant of 2016, so c3 (latest) is among the year's last commits
    assert as_set(syntax.varargs_per_project_year(spark, h)) == {("r1", 2016, 2), ("r2", 2016, 1)}


def test_head_file_selections(h, spark):
    methods = {r.blob_id: (list(r.tokens), r.method_amount) for r in syntax.methods_per_blob(spark, h).collect()}
    assert methods == {"bP1": (["m"], 1)}
    calls = {r.blob_id: list(r.tokens) for r in syntax.call_argument_tokens(spark, h).collect()}
    assert calls == {"bP1": ["a", ""]}
    declared = {r.blob_id: list(r.tokens) for r in syntax.declared_argument_tokens(spark, h).collect()}
    assert declared == {"bP1": ["x"]}            # nested FunctionDefs do not repeat the node
    defaults = as_set(syntax.default_arguments_per_blob(spark, h).select("blob_id", "num_default_args"))
    assert defaults == {("bP1", 1)}
    lambdas = as_set(syntax.lambdas_per_blob(spark, h).select("blob_id", "lambda_functions"))
    assert lambdas == {("bP1", 1)}
    private = as_set(syntax.private_methods_per_blob(spark, h).select("blob_id", "path", "private_methods"))
    assert private == {("bJ1", "src/A.java", 1)}   # smallest path of the blob's two entries
    comments = as_set(syntax.comment_lines_per_blob(spark, h).select("blob_id", "commented_lines"))
    assert comments == {("bJ1", 1)}


def test_unparsed_and_invalid(h, spark):
    assert as_set(syntax.unparsed_blobs(spark, h).select("repository_id", "blob_id")) == {("r2", "bP0")}
    inv = {r.repository_id: (list(r.blob_ids), r.n_blobs)
           for r in syntax.invalid_files_per_project(spark, h, only_invalid=True).collect()}
    assert inv == {"r2": (["bP0"], 1)}


def test_tree_shape(h, spark):
    depth = {r.blob_id: (r.nodes, r.roots, r.depth, r.leaves)
             for r in syntax.tree_depth_per_blob(spark, h).collect()}
    assert depth == {"bJ1": (12, 1, 4, 6), "bP1": (13, 1, 5, 5)}
    classes = as_set(syntax.methods_per_class(spark, h))
    assert classes == {("bJ1", 1, "A", 1, 2)}


def test_references(h, spark):
    assert as_set(references.commits_with_many_refs(spark, h)) == {("r1", "c3", 2)}
    assert as_set(references.head_master_divergence(spark, h)) == {("r2", None, "c2"), ("r3", None, "d1")}
    head = as_set(references.head_commits_by_index(spark, h, 1).select("repository_id", "hash"))
    assert head == {("r1", "c3"), ("r1", "c2")}


def test_blobs_per_commit_counts_distinct_blobs(h, spark):
    got = dict(((r.repository_id, r.commit_hash), r.blob_amount)
               for r in files.blobs_per_commit(spark, h).collect())
    assert got[("r1", "c3")] == 8   # nine paths, bJ1 twice


def test_file_changes(h, spark):
    got = {(r.repository_id, r.hash): (r.added, r.deleted, r.modified)
           for r in files.file_changes_per_commit(spark, h).collect()}
    assert got[("r1", "c3")] == (8, 1, 1)
    assert got[("r1", "c1")] == (1, 0, 0)
