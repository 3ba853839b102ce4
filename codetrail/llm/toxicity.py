"""Toxicity scores that see through disguised words.

Writers hide insults behind look-alike characters, spaces between letters and
repeated letters.  Such a word is read as the output of a noisy channel: every
character stands for a few letters or for none, which makes a lattice, and the
Viterbi path under a character language model of the corpus is the word meant.
Scores rest on restored words.

1. Letter four-grams of all documents are counted: the language model.
2. A bounded sample of labelled documents shows which words and word beginnings
   mark toxic texts.  Near copies in the sample count once, and a mark must
   occur too often in toxic texts to be chance among all words tried.
3. A logistic curve turns a document's strongest mark into a probability.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from codetrail.llm.near_copies import shingle_sets
from codetrail.llm.texts import Words, mixed, read_corpus, slices, split_words, utf8_rows, written

#: Labelled documents used for learning, at most.
SAMPLE = 20_000
#: Letters that a character may stand for; a letter stands for itself.
LOOKS_LIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou"}
#: Log-probabilities of the channel: a look-alike, a repeated letter, a separator.
SWAP, REPEAT, SEPARATOR = -1.0, -0.5, -0.5

#: Letters that are words of their own in English, German, French or Spanish.
ONE_LETTER_WORDS = frozenset("aàeioôuy")
#: Longer words are known by their beginnings alone if it is unsure where they end.
LONGEST = 30

_OUTER = ".,;:?\"'()[]{}<>#%&=~^`/\\"
_MANY = re.compile(r"(.)\1{3,}", re.S)
# a doubled letter, a look-alike anywhere, or a separator inside
_DISGUISED = re.compile(r"([^\W\d_])\1|[013-57-9@$!|+*]|[^\W_][\W_]+[^\W_]")
_REPEATED = re.compile(r"(.)\1+", re.S)
_NO_LETTERS = re.compile(r"[\W\d_]+")
_LETTER = re.compile(r"[^\W\d_]")
_SEPARATOR = re.compile(r"[^\w@$!|+*]|[_26]")
_AROUND = re.compile(r"^[!|+*]+|[!|+*]+$")
# "he'll" and "l'ami" are not disguised
_SHORT_FORM = re.compile(r"^(?:[cdjlmnst]|qu)['\u2019](?=\w)|(?<=\w)['\u2019](?:s|t|d|m|ll|re|ve)$")
_LETTERS = np.zeros(256, np.int32)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(1, 27)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(27 ** 4, np.int64)
    for batch in slices(batches, 500):
        part = b" ".join(utf8_rows(batch.column(0).fill_null("")))
        c = _LETTERS[np.frombuffer(b"   " + part + b" ", np.uint8)]
        total += np.bincount(((c[:-3] * 27 + c[1:-2]) * 27 + c[2:-1]) * 27 + c[3:], minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])


def letter_model(texts: DataFrame) -> np.ndarray:
    """Log-probability of a letter after three others, from all rows of a text column.

    The table has 27**4 cells whatever the corpus; 0 stands for anything but a to z.
    """
    counts = (texts.mapInArrow(_count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
              .toPandas())
    grams = np.zeros(27 ** 4)
    grams[counts["gram"].to_numpy(int)] = counts["n"].to_numpy(float)
    grams = grams.reshape(27, 27, 27, 27)
    likely = np.full(27, 1 / 27)
    for order in (grams.sum((0, 1, 2)), grams.sum((0, 1)), grams.sum(0), grams):
        likely = (order + 5 * likely) / (order.sum(-1, keepdims=True) + 5)
    return np.log(likely).astype(np.float32)


def restore(word: str, model: np.ndarray) -> tuple[str, list[int]]:
    """The letters most likely meant by a disguised word (Viterbi over its lattice), and the place of each in the word."""
    cells = memoryview(model.reshape(-1))
    paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}  # by the last three letters, the best way there
    for at, char in enumerate(word):
        if len(paths) == 1 and char.isalpha():
            (last, (score, path)), = paths.items()
            if not path or path[2] != char:  # no choice here
                cell = last * 27 + (ord(char) - 96 if "a" <= char <= "z" else 0)
                paths = {cell % 27 ** 3: (score + cells[cell], (path, at, char))}
                continue
        letters = char if char.isalpha() else LOOKS_LIKE.get(char, "")
        reached: dict[int, tuple[float, tuple | None]] = {}
        for last, (score, path) in paths.items():
            steps = []
            if not letters:
                steps.append((last, score + SEPARATOR, path))
            elif path and path[2] in letters:
                steps.append((last, score + REPEAT, path))
            for letter in letters:
                cell = last * 27 + (ord(letter) - 96 if "a" <= letter <= "z" else 0)
                steps.append((cell % 27 ** 3, score + cells[cell] + (0.0 if letter == char else SWAP), (path, at, letter)))
            for state, total, meant in steps:
                if state not in reached or total > reached[state][0]:
                    reached[state] = total, meant
        paths = reached
    _, path = paths[max(paths, key=lambda last: paths[last][0] + cells[last * 27])]
    found = []
    while path:
        path, *step = path
        found.append(step)
    return "".join(letter for _, letter in reversed(found)), [at for at, _ in reversed(found)]


def marks(word: str) -> list[str]:
    """A word and its beginnings, by which inflected and compound forms are known."""
    return [word + "$", *(word[:k] for k in (4, 5, 6) if len(word) >= k)] if len(word) >= 3 else []


def disguised(token: str) -> str:
    """The part of a lower-case token that may hide a word; empty if it can only be read as written."""
    core = _SHORT_FORM.sub("", token.strip(_OUTER))
    return _MANY.sub(r"\1\1\1", core) if _DISGUISED.search(core) and _LETTER.search(core) else ""


def written_words(word: str) -> list[str]:
    return [word] if word.isalpha() else [w for w in _NO_LETTERS.split(word) if w]


def meanings(token: str, model: np.ndarray) -> list[str]:
    """Marks of the words that a token holds, as written and as restored."""
    word = token.lower()
    core = disguised(word)
    return [m for w in (*written_words(word), *([restore(core, model)[0]] if core else ())) for m in marks(w)]


def head(word: str) -> str:
    """The first two letters without repeats; restoring a word of letters only keeps them."""
    return _REPEATED.sub(r"\1", word)[:2]


def strength_of(token: str, model: np.ndarray, lexicon: dict[str, float], heads: set[str]) -> float:
    """The strongest mark of a token.  A disguised word may begin and end at any separator.

    ``heads`` has the head of every mark: words without one need no restoring.
    """
    word = token.lower()
    core, words, best = disguised(word), written_words(word), 0.0
    if core.isalpha():
        if head(core) in heads:
            words.append(restore(core, model)[0])
    elif core:
        cuts = {0, len(core), *(k for found in _SEPARATOR.finditer(core) for k in found.span())}
        cuts.update(k for found in _AROUND.finditer(core) for k in range(found.start(), found.end() + 1))  # "!" may be a letter or not
        best = strongest(core, cuts, model, lexicon)
    for w in words:
        for mark in marks(w):
            best = max(best, lexicon.get(mark, 0.0))
    return best


def spelled_out(words: Words) -> list[tuple[int, str]]:
    """Runs of three and more single characters between white space, as (number of the text, characters)."""
    cores = {k: w.lower().strip(_OUTER) for k, w in enumerate(words.distinct.to_pylist()) if len(w) <= 4}
    single = np.zeros(len(words.distinct) + 1, bool)
    single[[k for k, core in cores.items() if len(core) <= 1]] = True
    alone = single[words.index]
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    cut = np.flatnonzero(np.concatenate([[True], (alone[1:] != alone[:-1]) | (text[1:] != text[:-1]), [True]])) if len(text) else np.zeros(1, int)
    runs = [(a, b) for a, b in zip(cut[:-1], cut[1:]) if b - a >= 3 and alone[a]]
    found = [(int(text[a]), _MANY.sub(r"\1\1\1", "".join(cores[k] for k in words.index[a:b]))) for a, b in runs]
    return [(k, run) for k, run in found if any(map(str.isalpha, run))]


def strongest(run: str, cuts: Iterable[int], model: np.ndarray, lexicon: dict[str, float]) -> float:
    """The strongest mark among words that may begin and end at the cuts of a run of characters.

    The run is read as written and as restored.  A word has a letter at least, and
    one of three letters needs an end of the run or a one-letter word on both
    sides: many harmless words have such a word inside.
    """
    best = 0.0
    real = [k for k, char in enumerate(run) if char.isalpha()]
    for letters, places in (("".join(run[k] for k in real), real), restore(run, model)):
        edges = sorted({bisect_left(places, k) for k in cuts})
        free = {0, len(letters)} | ({1} if letters[:1] in ONE_LETTER_WORDS else set()) | ({len(letters) - 1} if letters[-1:] in ONE_LETTER_WORDS else set())
        for a in edges:
            till = bisect_left(edges, a + LONGEST + 1)
            for b, mark in (*((a + k, letters[a:a + k]) for k in (4, 5, 6) if a + k <= len(letters)),
                            *((b, letters[a:b] + "$") for b in edges[bisect_left(edges, a + 3):till] if b - a > 3 or {a, b} <= free)):
                if lexicon.get(mark, 0.0) > best and any(run[k].isalpha() for k in places[a:b]):
                    best = lexicon[mark]
    return best


def _learn_rows(model: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mixed(np.arange(1, 4, dtype=np.uint64))
        for batch in slices(batches, 200):
            texts = batch.column(0).fill_null("")
            words = split_words(texts)
            of_word = [meanings(w, model) for w in words.distinct.to_pylist()]
            found = [{m for k in np.unique(at) for m in of_word[k]} for at in words.per_text(words.index)]
            for k, run in spelled_out(words):  # only whole runs teach: where else a word begins is unsure
                found[k].update(meanings(run, model))
            found = [sorted(f) for f in found]
            # three min-hashes of word shingles: near copies share most of them
            low = [[int(mixed(h ^ s).min() >> np.uint64(1)) if len(h) else 0 for s in seeds] for h in shingle_sets(texts)]
            yield pa.record_batch([batch.column(1), pa.array(found, pa.list_(pa.string())),
                                   *(pa.array([x[i] for x in low], pa.int64()) for i in range(3))],
                                  names=["toxic", "marks", "k0", "k1", "k2"])
    return run


def evidence(texts: pa.Array, model: np.ndarray, lexicon: dict[str, float]) -> np.ndarray:
    """Of each text its strongest mark, and a little for more of them."""
    words = split_words(texts)
    heads = {head(mark.rstrip("$")) for mark in lexicon}
    strength = np.array([strength_of(w, model, lexicon, heads) if lexicon else 0.0 for w in words.distinct.to_pylist()] or [0.0])
    found = [strength[at] for at in words.per_text(words.index)]
    for k, run in spelled_out(words) if lexicon else ():
        found[k] = np.append(found[k], strongest(run, range(len(run) + 1), model, lexicon))
    return np.array([f.max(initial=0.0) + 0.5 * np.log1p(np.count_nonzero(f)) for f in found])


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method, with a small ridge."""
    design, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        beta += np.linalg.solve((design.T * (p * (1 - p))) @ design + 0.1 * np.eye(2), design.T @ (y - p) - 0.1 * beta)
    return float(beta[0]), float(beta[1])


def _with_evidence(docs: DataFrame, text: str, model: np.ndarray, lexicon: dict[str, float]) -> DataFrame:
    """``docs`` with ``evidence`` added.  ``text`` names a column, or a field of
    the only column if that is a struct, so that no text travels twice."""
    kind = StructType([*docs.schema.fields, StructField("evidence", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            first = batch.column(0)
            texts = pc.struct_field(first, text) if pa.types.is_struct(first.type) else batch.column(text)
            yield pa.record_batch([*batch.columns, pa.array(evidence(texts, model, lexicon))], names=[*batch.schema.names, "evidence"])
    return docs.mapInArrow(run, kind)


def learn(docs: DataFrame, labels: DataFrame, model: np.ndarray, sample: int = SAMPLE) -> tuple[dict[str, float], float, float]:
    """Toxic marks with their log-odds, and the slope and offset of the curve.

    ``docs`` has id and text, ``labels`` id and toxic; at most ``sample``
    labelled documents are read.  Without labels of both kinds there are no
    marks, and every score is the share of toxic labels (0.5 without any).
    """
    chosen = (labels.filter("toxic is not null and id is not null").groupBy("id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(sample))
    texts = written(docs.join(F.broadcast(chosen), "id").select("text", "toxic"), "labelled")
    rows = texts.mapInArrow(_learn_rows(model), "toxic int, marks array<string>, k0 long, k1 long, k2 long")
    for key in ("k0", "k1", "k2"):  # of near copies the smallest row, so that a rerun learns the same
        rows = rows.groupBy(key).agg(F.min(F.struct("toxic", "marks", "k0", "k1", "k2")).alias("row")).select("row.*")
    once = written(rows.select("toxic", "marks"), "labelled")
    n, bad = once.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = (bad + 0.5) / (n + 1)
    if not 0 < bad < n:
        return {}, 0.0, float(np.log(rate / (1 - rate)))
    counts = (once.select("toxic", F.explode("marks").alias("mark")).groupBy("mark")
              .agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n")))
    tried = counts.count()
    # more often toxic than chance allows: rate**bad is below 5% / number of marks tried
    needed = max(3.0, np.log(tried / 0.05) / -np.log(rate))
    strong = (counts.filter((F.col("bad") >= needed) & (F.col("bad") >= 0.8 * F.col("n")))
              .orderBy(F.desc("bad"), "mark").limit(sample).toPandas())
    odds = np.log((strong["bad"] + 0.5) / (strong["n"] - strong["bad"] + 0.5) * (n - bad) / bad)
    lexicon = dict(zip(strong["mark"], odds.astype(float)))
    points = _with_evidence(texts, "text", model, lexicon).select("toxic", "evidence").toPandas()
    slope, offset = _logistic(points["evidence"].to_numpy(float), points["toxic"].to_numpy(float))
    return lexicon, slope, offset


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             threshold: float = 0.3, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Probability that a document is toxic, learnt from ``labels`` (id, toxic).

    One row per input row: doc_id, held_out, score and predicted (1 from
    ``threshold`` on).  Ids fall into folds by crc32; labels of the held-out
    fold are never read.  Null and empty texts get the score of a text without
    any mark.  Rows that repeat an id are scored by their own text; other
    columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return _learnt_scores(docs, "text", docs, labels, id_col, folds, held_out).select(
        F.col("id").alias(id_col), (_fold(folds) == held_out).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def _fold(folds: int):
    return F.coalesce(F.crc32(F.col("id").cast("string")) % folds, F.lit(-1))


def _learnt_scores(scored: DataFrame, text: str, docs: DataFrame, labels: DataFrame, id_col: str, folds: int, held_out: int) -> DataFrame:
    labels = labels.select(F.col(id_col).alias("id"), F.col("toxic").alias("toxic")).filter(_fold(folds) != held_out)
    model = letter_model(docs.select("text"))
    lexicon, slope, offset = learn(docs, labels, model)
    return (_with_evidence(scored, text, model, lexicon)
            .withColumn("score", 1 / (1 + F.exp(-(F.lit(slope) * F.col("evidence") + F.lit(offset))))))


def without_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.3, folds: int = 4, held_out: int = 2) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (_learnt_scores(rows, text_col, texts, labels, id_col, folds, held_out)
            .filter(F.col("score") < threshold).select("row.*"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents of a folder, learnt from its labels."""
    return toxicity(read_corpus(spark, folder), read_corpus(spark, folder, "labels"))
