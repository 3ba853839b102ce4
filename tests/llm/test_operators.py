"""Every operator against a plain Python version, on small rows made up here:
nulls, empty and long texts, ties, repeated rows and ids, clashing columns."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from codetrail.llm import (exact_copies, mixing, near_copies, piece_counts, quality, repeated_bytes, repeated_passages,
                           toxicity, urls, word_bpe)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")
KIND = "doc_id long, text string, lang string, source string, n_chars long, id string, key int, row int, size int, text_hash string"


def made_up_texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = text(70), text(300)
    near = base.split()
    near[150] = "changed"
    return [None, "", " \n\t", "one", "a b c", base, base, base.replace(" ", "\n", 3), " ".join(near), base.upper(),
            passage + " " + text(40), text(30) + " " + passage, text(25) + " " + passage + " " + text(9), "x " * 90, "ha " * 30 + text(20),
            text(9000), "q" * 40_000, text(60) + "\n" + text(3) + "\n" + text(3), *(text(80) for _ in range(12))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 7 else None, t, (None, "en", "de")[i % 3], (None, "b", "a")[i % 3], 0, "x", 1, 2, 3, "y") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[12]], KIND)  # one row twice


def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_exact_copies(docs):
    norm = lambda t: "".join(WORD.findall(t))
    groups = Counter(norm(t) for _, t in texts(docs))
    found = exact_copies.exact_copies(docs)
    assert rows(found, "doc_id", "group_size", "text_sha256") == sorted(((i, groups[norm(t)], sha(norm(t))) for i, t in texts(docs)), key=str)
    assert found.filter("kept").count() == len(groups)
    kept = exact_copies.without_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_longest_text_then_smallest_id_stays(spark):
    texts = [(5, "a b"), (3, "a b"), (1, "ab"), (8, "\ta  b"), (7, "a b\n\n"), (9, "c d"), (4, "c\td"), (None, "c d"), (6, None), (2, ""), (10, " ")]
    found = exact_copies.exact_copies(spark.createDataFrame(texts, "doc_id long, text string"))
    keep = {**dict.fromkeys((1, 3, 5, 7, 8), 7), **dict.fromkeys((4, 9, None), 4), **dict.fromkeys((2, 6, 10), 10)}
    assert {r.doc_id: r.keep_id for r in found.collect()} == keep
    assert sorted(r.doc_id for r in found.filter("kept").collect()) == [4, 7, 10]


def test_near_copies(docs):
    sets = []
    for i, t in texts(docs):
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets.append((i, {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    low = list(range(len(sets)))
    for _ in sets:
        for a, (_, s) in enumerate(sets):
            for b, (_, t) in enumerate(sets):
                if s and t and 100 * len(s & t) >= 75 * len(s | t):
                    low[a] = low[b] = min(low[a], low[b])
    smallest = {}
    for (i, _), g in zip(sets, low):
        if i is not None:
            smallest[g] = min(i, smallest.get(g, i))
    expected = [(i, len(s), smallest.get(g), i == smallest.get(g)) for (i, s), g in zip(sets, low)]
    assert rows(near_copies.near_copies(docs), "doc_id", "n_shingles", "component_id", "kept") == sorted(expected, key=str)


def test_repeated_passages(docs):
    seen, expected = {}, []
    for i, t in sorted(set(texts(docs)), key=lambda r: (r[0] is not None, r[0] or 0)):
        w, gone = WORD.findall(t), set()
        for k in range(len(w) - 19):
            if seen.setdefault(tuple(w[k:k + 20]), (i, k)) != (i, k):
                gone |= set(range(k, k + 20))
        expected += [(i, len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone)))] * texts(docs).count((i, t))
    assert rows(repeated_passages.without_repeats(docs), "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(expected, key=str)


def assert_repeated_bytes_go(docs):
    data = [(i, t.encode()) for i, t in texts(docs)]
    counts = Counter(t[k:k + 400] for _, t in data for k in range(len(t) - 399))
    expected = []
    for i, t in data:
        gone = bytearray(len(t))
        for k in range(len(t) - 399):
            if counts[t[k:k + 400]] > 1:
                gone[k:k + 400] = b"\1" * 400
        expected.append((i, len(t), sum(gone), len(re.findall(b"\1+", gone)), sha(bytes(x for x, g in zip(t, gone) if not g))))
    found = repeated_bytes.without_repeated_bytes(docs)
    assert rows(found, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(expected, key=str)


def test_repeated_bytes(docs):
    assert_repeated_bytes_go(docs)


def test_text_that_stands_everywhere_is_not_sorted_in_one_group(spark, monkeypatch):
    # made-up texts: one notice between beginnings and ends of which some are shared
    rng, widths, split = random.Random(5), [], repeated_bytes.split_stretches
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    notice, before, after = letters(410), [letters(300) for _ in range(4)], [letters(300) for _ in range(4)]
    made_up = [letters(200) + rng.choice(before)[-rng.randrange(1, 300):] + notice + rng.choice(after)[:rng.randrange(1, 300)] + letters(200) for _ in range(60)]
    monkeypatch.setattr(repeated_bytes, "GROUP", 2)
    monkeypatch.setattr(repeated_bytes, "split_stretches", lambda stretches, width: widths.append(width) or split(stretches, width))
    assert_repeated_bytes_go(spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string"))
    assert widths == [48, 8, 1]


def test_contents_move_only_to_be_compared(spark, monkeypatch):
    # made-up texts: copies of one, and two others that share a part
    rng, tables, written = random.Random(6), {}, repeated_bytes.written
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    copied, part = letters(3000), letters(500)
    made_up = [copied, copied, copied, letters(600) + part + letters(600), letters(600) + part + letters(600)]
    monkeypatch.setattr(repeated_bytes, "written", lambda df, job: tables.setdefault(job, written(df, job)))
    assert_repeated_bytes_go(spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string"))
    moved = [row.content.decode() for job, table in tables.items() if job != "stretches" and "content" in table.columns for row in table.collect()]
    assert moved and not any(content in copied for content in moved)


def test_word_tokens(docs):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    library = word_bpe.load_tokenizer(path)
    ids = {t: library.encode(t, add_special_tokens=False).ids for _, t in texts(docs)}
    encoded = word_bpe.encode_texts(docs, path, piece_chars=1000)
    decoded = word_bpe.decode_ids(encoded, path)
    assert rows(decoded, "doc_id", "ids", "text") == sorted(
        ((i, ids[t], library.decode(ids[t], skip_special_tokens=False)) for i, t in texts(docs)), key=str)


def test_trees_of_unsplit_text():
    library, rng = word_bpe.load_tokenizer(f"{TOKENIZERS}/word_bpe_49k.json"), random.Random(2)
    word_ids = word_bpe.WordIds(library)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b", "th", "ing", "'s", "7", "ü", "日", "!", "<|endoftext|>", " "], [9, 9, 9, 9, 2, 2, 2, 2, 2, 1, 1], k=200))
        size = -(-len(text) // 8)
        pieces = word_bpe.encode_pieces(library, word_ids, [text[k * size:(k + 1) * size] for k in range(8)])
        assert word_bpe.join_tree(word_bpe._with_places(library), pieces) == library.encode(text, add_special_tokens=False).ids


def test_piece_counts(docs):
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    library = piece_counts.load_pieces(path)
    expected = [(i, len(t.encode()), len(library.encode(t))) for i, t in texts(docs)]
    assert rows(piece_counts.count_tokens(docs, path, chunk_chars=1000, overlap=20), "doc_id", "n_bytes", "n_tokens") == sorted(expected, key=str)


def test_mixture(docs):
    found = mixing.mixture(docs)
    sources = {r.target: r for r in found.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max("size").alias("largest")).collect()}
    assert abs(sum(sources) - sum(len(WORD.findall(t)) for _, t in texts(docs))) < 1e-6
    assert all(abs(r.taken - r.target) <= r.largest for r in sources.values())
    assert found.filter("taken > 3 * size").isEmpty() and rows(found, "*") == rows(mixing.mixture(docs), "*")
    assert mixing.mixed_rows(docs).columns == docs.columns


@pytest.mark.parametrize("sizes", [[10, 1000, 5, 700], [1, 1, 1, 5000, 20, 0], [300], [0, 0], [50, 50, 50, 50, 50, 50, 50]])
def test_targets_share_the_excess_of_small_sources(spark, sizes):
    """Against plain resharing: cap what is above three times its source, deal the rest out again."""
    names = [chr(97 + i) for i in range(len(sizes) - 1)] + [None]  # null comes last
    weights, capped = [(5, 2, 1)[i % 3] for i in range(len(sizes))], {}
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        left = sum(sizes) - sum(capped.values())
        share = {i: left * weights[i] / sum(weights[j] for j in free) for i in free}
        above = {i: 3 * sizes[i] for i in free if share[i] > 3 * sizes[i]}
        if not above:
            break
        capped |= above
    table = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(table, (5, 2, 1), 3).collect()}
    assert found == pytest.approx({names[i]: t for i, t in (capped | share).items()})


def test_quality_counts(docs, spark):
    expected = []
    for i, t in texts(docs):
        w, lines = WORD.findall(t), [x for x in t.split("\n") if WORD.search(x)]
        runs = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        twice = {r for r, n in Counter(runs).items() if n > 1}
        again = len({k + j for k, r in enumerate(runs) if r in twice for j in range(3)})
        expected.append((i, len(w), sum(map(len, w)), len(lines) - len(set(lines)), again, len(w) < 50 or 100 * again > 50 * len(w)))
    labels = spark.createDataFrame([(20, 1), (21, 1), (21, 0), (None, 1), (22, None)], "doc_id long, quality int")
    found = quality.quality(docs, labels)
    assert rows(found, "doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed") == sorted(expected, key=str)
    assert found.filter("kept = base_failed").isEmpty()  # too few labels to prove a cutoff


def test_different_words_do_not_repeat_in_very_long_texts(spark):
    # 44 bits of the hashes of the first and the last three words are equal
    text = F.concat(F.lit("x5950474 b c "), F.array_join(F.sequence(F.lit(1), F.lit(600_000)), " "), F.lit(" x14981901 b c"))
    counts = quality.text_counts(spark.range(1).select("id", F.lit("").alias("stratum"), text.alias("text"))).first()
    assert (counts.n_words, counts.n_repeat_words) == (600_006, 0)


def test_binomial_bound_is_exact(spark):
    from math import comb
    for k, n in ((0, 50), (3, 400), (1, 90)):
        got = spark.range(1).select(quality.chance_of_at_most(F.lit(k).cast("long"), F.lit(n).cast("long"), 0.02)).first()[0]
        assert got == pytest.approx(sum(comb(n, j) * 0.02 ** j * 0.98 ** (n - j) for j in range(k + 1)))


def test_toxic_words_are_found_in_disguise(spark):
    # the insults are made up: "grobnak" and "zulfit"
    rng = random.Random(1)
    plain = ["tavel", "morin", "selda", "pirone", "katuma", "doline", "vestar", "lumino"]
    def text(insult=None):
        words = ["".join(rng.choices("aeioulnrst", k=5)) if rng.random() < 0.5 else rng.choice(plain) for _ in range(40)]
        return " ".join(words + [insult] if insult else words)
    learnt = [(i, text(("grobnak", "zulfit")[i % 2] if i % 5 < 2 else None), int(i % 5 < 2)) for i in range(300)]
    hidden = [(1000, text("gr0bnak"), 1), (1001, text("z u l f i t"), 1), (1002, text("grooobnak"), 1), (1003, text(), 0), (1004, None, 0), (None, "", 0)]
    docs = spark.createDataFrame(learnt + hidden, "doc_id long, text string, toxic int")
    found = toxicity.toxicity(docs.drop("toxic"), docs.filter("doc_id < 1000").select("doc_id", "toxic"))
    assert found.join(docs, "doc_id").filter("predicted != toxic").isEmpty() and found.count() == docs.count()


def test_spelled_out_words_are_found_between_others():
    # the insults are made up: "grobnak", "zülfit" and "arb"
    model, lexicon = np.zeros((27,) * 4, np.float32), {"grobnak$": 3.0, "zülfit$": 3.0, "arb$": 3.0}
    toxic = ["you are a g r o b n a k", "you are a g r o b n a k a", "z ü l f i t", "so\ng\nr\no\nb\nn\na\nk", "a  g \t r  o  b  n  a  k.", "g r 0 b n a k", "a a r b"]
    clean = [None, "", "a b c d e f g", "1 2 3 4 5", "c a r b o n", "g r o b", "g r o", "b n a k"]
    found = toxicity.evidence(pa.array(toxic + clean), model, lexicon)
    assert (found > 0).tolist() == [True] * len(toxic) + [False] * len(clean)


def test_words_with_doubled_letters_and_separators_are_restored():
    # the insults are made up: "grobnak", "zulfi" and "hell"
    model, lexicon = np.full((27,) * 4, -3.0, np.float32), {"grobnak$": 3.0, "zulfi$": 3.0, "hell$": 3.0}
    toxic = ["ggrobnak", "groobnakk", "gro.bnak", "so,gro-bn.ak/you", "grobn4k", "gro\u00a0bnak", "*gr0bnak*", "zulf!", "zul-f!!", "he.ll", "l'gro'bnak"]
    clean = ["he'll", "he\u2019ll", "hel", "bnak.gro", "2024-01-05", "!!!", "shello"]
    found = toxicity.evidence(pa.array(toxic + clean), model, lexicon)
    assert (found > 0).tolist() == [True] * len(toxic) + [False] * len(clean)


def test_aliases_inherit_blocks(spark):
    page = '<link rel="canonical" href="%s">'
    pages = spark.createDataFrame([
        (1, "http://a.example.org/en/1", page % "http://b.net/x"), (2, "http://b.net/x", None), (3, None, None), (4, "no address", ""),
        (5, "HTTP://A.Example.NET/en/1#top", ""), (6, "http://c.org/fr/1", page % "http://b.net/y"), (7, "http://d.org/en", page % "http://c.org/fr/1")],
        "page_id long, url string, html string")
    found = urls.url_verdicts(pages, urls.alias_links(pages))
    assert rows(found, "page_id", "host", "path", "rule", "verdict") == [
        (1, "a.example.org", "/en/1", None, "block"), (2, "b.net", "/x", "net/", "block"), (3, "", "", None, "allow"), (4, "", "", None, "allow"),
        (5, "a.example.net", "/en/1", "example.net/en/", "allow"), (6, "c.org", "/fr/1", "org/fr/", "allow"), (7, "d.org", "/en", None, "allow")]


def test_aliases_match_however_they_are_written(spark):
    # (page, canonical target, address of the blocked page it means)
    cases = [("http://a.org/1", "http://b.org/x?p=1&amp;copy=2&copy=3", "http://b.org/x?p=1&copy=2&copy=3"), ("http://a.org/2", "HTTP://B.org/Two", "http://b.ORG/Two#top"),
             ("https://a.org/3", "//b.org/three", "https://b.org/three"), ("http://a.org/d/4", "page.html", "http://a.org/d/page.html"),
             ("http://a.org/d/5", "./x", "http://a.org/d/x"), ("http://a.org/d/6?p=1", "?p=2", "http://a.org/d/6?p=2"),
             ("http://a.org/d/7", "../y", "http://a.org/y"), ("http://a.org/8", "http://c.org", "http://c.org/")]
    pages = spark.createDataFrame([(k, url, f'<link rel="canonical" href="{to}">') for k, (url, to, _) in enumerate(cases)]
                                  + [(100, "http://a.org/9", '<link rel="canonical" href="http://[x/">'), (101, None, '<link rel="canonical" href="z">')],
                                  "page_id long, url string, html string")
    blocked = spark.createDataFrame([(meant, f"http://blocked.net/{k}") for k, (_, _, meant) in enumerate(cases)], "a string, b string")
    found = urls.url_verdicts(pages, urls.alias_links(pages).unionByName(blocked))
    assert rows(found, "page_id", "verdict") == sorted([*((k, "block") for k in range(len(cases))), (100, "allow"), (101, "allow")], key=str)


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for result in (exact_copies.exact_copies(none), exact_copies.without_copies(none), near_copies.near_copies(none), near_copies.one_of_each(none),
                   repeated_passages.without_repeats(none), repeated_bytes.without_repeated_bytes(none), mixing.mixture(none), mixing.mixed_rows(none),
                   word_bpe.token_digests(none, f"{TOKENIZERS}/word_bpe_49k.json"), piece_counts.count_tokens(none, f"{TOKENIZERS}/piece_bpe_32k.model"),
                   quality.quality(none, labels), toxicity.toxicity(none, labels), toxicity.without_toxic(none, labels)):
        assert result.count() == 0
