"""Phrases whose words stand together more often than by chance.

Mining follows Toivonen, "Sampling Large Databases for Association Rules" (VLDB
1996).  A sample proposes phrases.  One pass over all texts then counts the
proposed phrases and their negative border: every phrase that occurs and whose
two next shorter parts were proposed.  If a phrase of the border is frequent
without having been proposed, longer phrases around it may have been missed; a
further pass counts these too.

The border is large, so its phrases travel as 64-bit codes.  Two phrases with one
code can only be counted too high; the further pass counts what seems frequent
word by word.  Codes to look up are kept in a table of bits, whose chance hits
also only add work.  Results are exact at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codetrail.llm.bits import bit_table, member
from codetrail.llm.texts import mixed, read_corpus, recoded, slices, utf8_rows, written

LONGEST = 5
#: Part of the texts that proposes phrases, and how often one must occur there: 2 of the 5 times
#: that a phrase with 100 occurrences has on average.
SAMPLE, SAMPLE_TIMES = 0.05, 2

_STEP = np.uint64(0x9E3779B97F4A7C15)

#: A to Z in lower case; tabs as spaces; what ends a piece as line feeds.
PIECES = bytes(10 if chr(c) in ".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in bytes(range(256)).lower())


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of texts; the word, the text and the number of following
    words in its piece (itself included) at every place."""
    texts = recoded(texts, PIECES)
    _, ends, data = texts.buffers()
    ends, data = np.frombuffer(ends, np.int64), np.frombuffer(data, np.uint8)
    inside = (data != 32) & (data != 10)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = ends[:-1][ends[:-1] < len(data)]
    first[edges] |= inside[edges]
    at = np.flatnonzero(first)
    text = np.searchsorted(ends, at, "right") - 1
    # a word starts a piece if a separator or the start of a text lies between it and the word before
    piece = np.searchsorted(np.flatnonzero(data == 10), at) + text
    last = np.flatnonzero(np.diff(piece, append=-1))
    left = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(at)) + 1
    starts = np.append(np.flatnonzero(first[inside]), np.count_nonzero(inside)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(starts), pa.py_buffer(data[inside].tobytes())]).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(zero_copy_only=False).astype(np.int64), text, left


class _Places:
    """Codes of the phrases that start at every word of some texts, growing by a word at a time."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        import xxhash
        hashes = lambda column: np.fromiter(map(xxhash.xxh3_64_intdigest, utf8_rows(column)), np.uint64, len(column))
        langs = langs.fill_null("und").dictionary_encode()
        self.words, self.word, text, self.left = _words(texts)
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy(zero_copy_only=False)[text].astype(np.int64)
        self._hashes = hashes(self.words)
        self.codes = hashes(self.langs)[self.lang]

    def longer(self, parts: np.ndarray, n: int) -> np.ndarray:
        """Where a phrase of n words starts both of whose parts are marked; its code is in ``codes`` then."""
        at = np.flatnonzero(parts[:-1] & parts[1:] & (self.left >= n)) if n > 1 else np.arange(len(self.word))
        self.codes[at] = mixed(self.codes[at] * _STEP + self._hashes[self.word[at + n - 1]])
        return at

    def marks(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        marked = np.zeros(len(self.word) + 1, bool)
        marked[at] = values
        return marked


def _border(proposed: Broadcast | None):
    """Codes and numbers of the phrases whose parts were proposed (without ``proposed``, of all)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            places, parts, found = _Places(*batch.columns), None, [np.empty(0, np.uint64)]
            for n in range(1, LONGEST + 1):
                at = places.longer(parts, n)
                found.append(places.codes[at])
                parts = places.marks(at, member(proposed and proposed.value, found[-1]))
            codes, times = np.unique(np.concatenate(found), return_counts=True)
            yield pa.record_batch([pa.array(codes.view(np.int64)), pa.array(times)], names=["code", "times"])
    return run


def _summed(batches: Iterator[pa.RecordBatch], rows: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Phrases of a task counted together, as long as there are at most ``rows`` of them."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) > 2 * rows:
            held = _sum(held)
            if sum(map(len, held)) > rows:
                yield from held
                held = []
    yield from _sum(held) if held else ()


def _sum(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    names = batches[0].schema.names
    total = pa.Table.from_batches(batches).group_by(names[:-1]).aggregate([(names[-1], "sum")])
    return total.rename_columns({f"{names[-1]}_sum": names[-1]}).select(names).combine_chunks().to_batches()


def _in_words(proposed: Broadcast, frequent: Broadcast):
    """Phrases that seem frequent, and those never counted before whose parts are
    frequent or were themselves never counted."""
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space = pa.scalar(" ", pa.large_string())
        for batch in slices(batches):
            places = _Places(*batch.columns)
            words, word, gram, counted, good = places.words, places.word, places.lang.copy(), None, None
            for n in range(1, LONGEST + 1):
                at = places.longer(good, n)
                before = counted[at] & counted[at + 1] if n > 1 else np.ones(len(at), bool)
                go_on = ~before | member(frequent.value, places.codes[at])
                counted = places.marks(at, before & member(proposed.value, places.codes[at]))
                good, at = places.marks(at, go_on), at[go_on]
                # numbers for the phrases of this batch, from those of their beginnings
                _, one, gram[at], times = np.unique(gram[at] * len(words) + word[at + n - 1], return_index=True, return_inverse=True, return_counts=True)
                place = at[one]
                found = pc.binary_join_element_wise(*(words.take(pa.array(word[place + k])) for k in range(n)), space)
                yield pa.record_batch([places.langs.take(pa.array(places.lang[place])).cast(pa.string()), found.cast(pa.string()),
                                       pa.array(np.full(len(place), n, np.int32)), pa.array(times)], names=["lang", "phrase", "words", "times"])
    return lambda batches: _summed(phrases(batches))


def frequent_phrases(docs: DataFrame, least: int = 100, text_col: str = "text", lang_col: str = "lang", sample: float = SAMPLE) -> DataFrame:
    """Phrases of one to five words with at least ``least`` occurrences in texts of one language.

    Columns lang (``und`` for null), phrase (words joined by a space), words and
    times.  A to Z are lower-cased; words are separated by spaces and tabs; no
    phrase crosses a line break or one of ``.,;:!?``.  Overlapping occurrences
    count.  Null and empty texts have no words; repeated rows count each time.
    """
    docs = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    seem = lambda rows, proposed, times: written(rows.mapInArrow(_border(proposed), "code long, times long").groupBy("code")
                                                 .agg(F.sum("times").alias("times")).filter(F.col("times") >= times).select("code"), "phrase_codes")
    proposed = bit_table(seem(docs.sample(sample, 1), None, SAMPLE_TIMES))
    frequent = bit_table(seem(docs, proposed, least))
    return written(docs.mapInArrow(_in_words(proposed, frequent), "lang string, phrase string, words int, times long")
                   .groupBy("lang", "phrase").agg(F.first("words").alias("words"), F.sum("times").alias("times"))
                   .filter(F.col("times") >= least), "phrases")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to five words of each language by how much more
    often their parts stand together than by chance.

    A phrase with a occurrences, cut into parts with l and r, scores
    floor(1000 * a * n / (l * r)), n being all words of the language; the cut with
    the lowest score counts.  Phrases that never occur outside a longer frequent
    phrase are left out.
    """
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    all_words = docs.groupBy("lang").agg(F.sum(_word_count("text")).alias("n"))
    found = frequent_phrases(docs, least)
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    longer = (found.filter("words > 2").select("lang", F.explode(F.array(part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))).alias("phrase"), "times")
              .groupBy("lang", "phrase").agg(F.max("times").alias("inside")))
    candidates = (found.filter("words > 1").join(longer, ["lang", "phrase"], "left")
                  .filter("inside is null or inside < times").join(all_words, "lang"))
    cuts = candidates.select("lang", "phrase", F.col("times").alias("a"), "n", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"),
                             part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("words")).alias("right"))
    times = found.select("lang", "phrase", "times")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    scored = (cuts.join(times.toDF("lang", "left", "l"), ["lang", "left"]).join(times.toDF("lang", "right", "r"), ["lang", "right"])
              .withColumn("over", exact("a") * 1000 * exact("n")).withColumn("under", exact("l") * exact("r"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("over div under").alias("score"), "cut", "l", "r")).alias("best")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score").withColumn("rank", F.row_number().over(order).cast("long"))
            .filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _word_count(text: str) -> F.Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^ \t\n\x0B\f\r.,;:!?]+")).cast("long")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations in all documents of a folder, for each language."""
    return collocations(read_corpus(spark, folder))
