"""License notices, ranked search and phrase mining against plain Python versions,
on small rows made up here: nulls, empty and long texts, ties, repeated rows."""

import math
import random
import re
from collections import Counter

import pytest

from codetrail.llm import notices, phrases, search

KIND = "doc_id long, text string, lang string, source string, term string, block int, label string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeéA", k=rng.randint(1, 3))) for _ in range(60)]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", " ", "\t ", ", ", ".\n"]) for _ in range(n))
    same = text(50)
    return [None, "", " \n.,", "one", "a", *(text(rng.randint(1, 120)) for _ in range(40)), same, same, same, text(6000), "ab ab ab " * 40,
            "hot phrase number one. " * 30, "rare words of copies; " * 9]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 7 else None, t, (None, "en", "de")[i % 3], "s", "x", 1, "y") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[12]], KIND).repartition(3)


def plain_phrases(rows, least):
    found, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            found.update((lang, tuple(words[i:i + n])) for n in range(1, 6) for i in range(len(words) - n + 1))
    return {k: n for k, n in found.items() if n >= least}, total


def test_frequent_phrases_are_exact_whatever_the_sample_proposes(docs):
    rows = [(r.lang, r.text) for r in docs.collect()]
    expected = {(lang, " ".join(p)): n for (lang, p), n in plain_phrases(rows, 8)[0].items()}
    for sample in (0.9, 0.2, 0.0):  # without any proposal the further pass finds everything but single words
        got = phrases.frequent_phrases(docs, 8, sample=sample)
        assert {(r.lang, r.phrase): r.times for r in got.collect()} == expected
        assert got.count() == len(expected)


def test_collocations(docs):
    found, total = plain_phrases([(r.lang, r.text) for r in docs.collect()], 8)
    inside = {(lang, p[i:i + n]) for (lang, p), a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
              if a >= found[lang, p[i:i + n]]}
    ranked = {}
    for (lang, p), a in found.items():
        if len(p) > 1 and (lang, p) not in inside:
            score, k = min((1000 * a * total[lang] // (found[lang, p[:k]] * found[lang, p[k:]]), k) for k in range(1, len(p)))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), found[lang, p[:k]], found[lang, p[k:]]))
    expected = sorted((lang, rank, p.decode(), -a, left, right, total[lang], -score)
                      for lang, best in ranked.items() for rank, (score, a, p, left, right) in enumerate(sorted(best)[:20], 1))
    assert sorted(map(tuple, phrases.collocations(docs, 8, 20).collect())) == expected


def test_search(spark, docs):
    rows = [(r.doc_id, Counter(TERM.findall(lower(r.text)))) for r in docs.collect()]
    n_docs, n_terms = sum(1 for _, c in rows if c), sum(sum(c.values()) for _, c in rows)
    df = Counter(t for _, c in rows for t in c)
    texts = made_up_texts()
    items = [(1, texts[9]), (1, texts[9]), (2, "one One hot nowhere"), (3, None), (4, "?"), (5, texts[47]), (None, "phrase")]
    expected = []
    for item, text in set(items):
        terms, scores = TERM.findall(lower(text)), []
        for doc, c in rows:
            m = 25 + 75 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            scores += [(-score, doc is not None, doc)] if score else []
        expected += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:10], 1)]
    got = search.best_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert search.best_documents(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert search.best_documents(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_notices_with_edits(spark):
    # notices damaged on purpose
    rows = [(1, "Released under the MIT License."), (2, "x Relased  under\nthe M1T licence, y"), (3, "under the moon it lies"), (4, None), (5, ""),
            (6, "mit license MIT LICENSE mit licenses summit license"), (7, "a " * 5000 + "General Public-License"), (1, "licensed under the apach license version 2.0")]
    got = {(r.doc_id, r.n_words): r for r in notices.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    labels = {k: sorted({p.label for p in r.places}) for k, r in got.items()}
    assert labels == {(1, 5): ["mit"], (2, 7): ["mit"], (3, 5): [], (4, 0): [], (5, 0): [], (6, 8): ["mit"], (7, 5003): ["gpl"], (1, 8): ["apache"]}
    assert [(p.exact, p.first_word, p.last_word) for p in got[6, 8].places] == [(True, 0, 1), (True, 2, 3)]
    assert [(p.exact, p.first_word, p.last_word, p.edits) for p in got[2, 7].places] == [(False, 1, 5, 3)]


def test_every_bounded_edit_is_found():
    # the seeds may miss no place that matching the whole text would find
    import regex
    rng = random.Random(3)
    finder = notices.Finder(notices.NOTICES)
    for i, notice in enumerate(notices.NOTICES):
        for _ in range(20):
            text = list(notice.text)
            for _ in range(rng.randint(0, notice.edits)):
                at = rng.randrange(len(text))
                text[at:at + 1] = rng.choice([[], ["x"], [text[at], "q"]])
            text = "some words before " + "".join(text) + " and after"
            found = [p for p in finder.places(text) if p.notice == i]
            best = regex.search(f"(?b)(?:{re.escape(notice.text)}){{e<={notice.edits}}}", text)
            assert found and best and min(p.edits for p in found) <= notice.edits
