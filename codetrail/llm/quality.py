"""Text quality rules whose thresholds carry a guarantee.

Every text gets simple counts and a base check.  Further rules reject a text
when a signal (symbols per word, share of repeated lines, share of repeated
words) is above a cutoff.  Cutoffs are chosen per stratum from documents that
are labelled good: the lowest cutoff is taken for which an exact binomial test
shows that at most ``false_rejection`` of good texts are lost.  The allowance is
split over the rules, and the error of the tests over all tests that are made
(Bonferroni), so all promises hold together with probability ``1 - error``.
Where labels are too few to prove a cutoff, the rule rejects nothing.

All of it is column expressions: a text is never taken apart into rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codetrail.llm.texts import read_corpus, written

FALSE_REJECTION, ERROR = 0.03, 0.05
SIGNALS = {
    "symbols": lambda: F.col("n_symbols") / F.col("n_words"),
    "lines": lambda: F.col("n_dup_lines") / F.col("n_lines"),
    "repeats": lambda: F.col("n_repeat_words") / F.col("n_words"),
}
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5, 1.0)
_SPACE = r"[\x20\x09-\x0D]"


def text_counts(docs: DataFrame) -> DataFrame:
    """Add counts of words, characters, symbols, and repeated lines and words to id, text, stratum."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, _SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    cut = (docs.select("id", "stratum", words.alias("words"), lines.alias("lines"),
                       F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
           .withColumn("n_words", F.size("words").cast("long")))
    # sorted, equal windows are neighbours; the hash makes comparing fast, the words make it exact
    runs = F.expr("""sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
        (w, i) -> struct(struct(xxhash64(w, words[i + 1], words[i + 2]) as hash, w as a, words[i + 1] as b, words[i + 2] as c) as window, i as place)))""")
    found = F.expr("""sort_array(transform(filter(runs, (x, i) ->
            x.window = get(runs, i + 1).window or x.window = get(runs, i - 1).window),
        x -> cast(x.place as long)))""")
    covered = F.expr("""aggregate(transform(found, (p, i) -> least(3L, coalesce(get(found, i + 1) - p, 3L))), 0L, (a, b) -> a + b)""")
    return (cut.select("id", "stratum", "n_words", "words", "n_symbols",
                       F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                       F.size("lines").cast("long").alias("n_lines"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
            .withColumn("runs", runs).drop("words").withColumn("found", found).drop("runs")
            .withColumn("n_repeat_words", covered).drop("found"))


def chance_of_at_most(k: Column, n: Column, p: float) -> Column:
    """Exact probability of at most ``k`` hits in ``n`` trials of probability ``p``.

    1 where k is above its mean, since no test passes there.
    """
    first = n * F.ln(F.lit(1 - p))
    term = lambda at, i: at["term"] + F.ln((n - i + 1) / i) + F.ln(F.lit(p / (1 - p)))
    total = F.aggregate(F.sequence(F.lit(0).cast("long"), k),
                        F.struct(first.alias("term"), F.lit(0.0).alias("sum")),
                        lambda at, i: F.struct(F.when(i > 0, term(at, i)).otherwise(first).alias("term"),
                                               (at["sum"] + F.exp(F.when(i > 0, term(at, i)).otherwise(first))).alias("sum")))
    return F.when(k > n * p, 1.0).otherwise(total["sum"])


def cutoffs(good: DataFrame, false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """The proven cutoff of each signal per stratum (null: none), from texts labelled good."""
    share = false_rejection / len(SIGNALS)
    losses = [F.struct(F.lit(name).alias("signal"), F.lit(c).alias("cutoff"),
                       F.count_if(signal() > c).cast("long").alias("lost"))
              for name, signal in SIGNALS.items() for c in CUTOFFS]
    tests = (good.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), F.array(*losses).alias("tests")))
    strata = tests.count()
    allowed = error / max(1, strata * len(losses))
    passed = (tests.select("stratum", "n", F.explode("tests").alias("test"))
              .filter(chance_of_at_most(F.col("test.lost"), F.col("n"), share) <= allowed))
    return passed.groupBy(F.col("stratum").alias("of")).agg(
        *(F.min(F.when(F.col("test.signal") == name, F.col("test.cutoff"))).alias(f"{name}_cutoff") for name in SIGNALS))


def quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
            false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """Counts and verdict for every text; ``labels`` has id and quality (1: good).

    One row per input row: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 50 words, or over half of them repeated)
    and kept.  A null or empty text has no words and fails the base check.  A
    null stratum is a stratum.  An id that is labelled both ways is not good;
    rows that repeat an id are judged each by its own text.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(stratum_col).alias("stratum"))
    counted = written(text_counts(docs).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))), "counts")
    good = (labels.select(F.col(id_col).alias("id"), "quality").filter("quality is not null").groupBy("id")
            .agg(F.min("quality").alias("quality")).filter("quality = 1").select("id"))
    proven = cutoffs(counted.filter("not base_failed").join(good, "id", "left_semi"), false_rejection, error)
    within = reduce(Column.__and__, (F.coalesce(signal() <= F.col(f"{name}_cutoff"), F.lit(True)) for name, signal in SIGNALS.items()))
    return (counted.join(proven, F.col("stratum").eqNullSafe(F.col("of")), "left")
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & within).alias("kept")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents of a folder, with thresholds from its labels."""
    return quality(read_corpus(spark, folder), read_corpus(spark, folder, "labels"))
