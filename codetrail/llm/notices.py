"""License notices in texts, also where they were retyped or damaged.

A notice that has at most k edits still holds one of k + 1 parts of it unchanged
(the pigeonhole principle).  All parts of all notices are looked up in one pass
over a text; only the surroundings of a part that was found are matched against
its notice, with a bounded number of edits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetrail.llm.texts import TERMS, read_corpus, recoded, slices, utf8_rows


class Notice(NamedTuple):
    """Words in lower case without punctuation, and how many edits (characters
    inserted, deleted or replaced) a place may differ by.  Without edits a place
    must consist of whole words."""

    label: str
    text: str
    edits: int = 0


#: The names of licenses; these count wherever their words stand in a row.
NAMES = (Notice("mit", "mit license"), Notice("apache", "apache license"), Notice("gpl", "general public license"))

#: Short notices as projects write them.  One edit for about ten letters.
NOTICES = (
    Notice("mit", "released under the mit license", 3),
    Notice("mit", "licensed under the mit license", 3),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 7),
    Notice("apache", "licensed under the apache license version 2 0", 4),
    Notice("apache", "spdx license identifier apache 2 0", 3),
    Notice("mit", "spdx license identifier mit", 2),
    Notice("gpl", "licensed under the gnu general public license", 4),
    Notice("gpl", "under the terms of the gnu general public license", 4),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("bsd", "licensed under the bsd license", 2),
    Notice("mpl", "subject to the terms of the mozilla public license", 4),
    Notice("epl", "eclipse public license", 2),
    Notice("cc", "licensed under a creative commons attribution", 4),
    Notice("cc", "licensed under cc by", 1),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", 6),
)


def parts(notice: Notice) -> list[tuple[int, str]]:
    """``edits`` + 1 parts of a notice with their offsets; one of them survives any so many edits."""
    n = notice.edits + 1
    cuts = [len(notice.text) * k // n for k in range(n + 1)]
    return [(start, notice.text[start:end]) for start, end in zip(cuts, cuts[1:])]


class Place(NamedTuple):
    notice: int
    start: int
    end: int
    edits: int


class Finder:
    """Finds notices in texts whose words are joined by single spaces."""

    def __init__(self, notices: tuple[Notice, ...]):
        import ahocorasick
        import regex
        self.notices = notices
        # matches may overlap each other's ends, so whole words are tested around them
        self.patterns = [regex.compile(f"(?e)(?:{re.escape(n.text)}){{e<={n.edits}}}") if n.edits else None for n in notices]
        seeds: dict[str, list[tuple[int, int]]] = {}
        for i, notice in enumerate(notices):
            for offset, part in parts(notice):
                seeds.setdefault(part, []).append((i, offset))
        self.seeds = ahocorasick.Automaton()
        for part, users in seeds.items():
            self.seeds.add_word(part, (len(part), users))
        self.seeds.make_automaton()

    def places(self, text: str) -> list[Place]:
        found, near = [], {}
        for last, (length, users) in self.seeds.iter(text):
            for i, offset in users:
                start, notice = last + 1 - length - offset, self.notices[i]
                end = start + len(notice.text)
                if notice.edits:
                    # the edits before and after the part move the ends of the place
                    low, high = max(0, start - notice.edits), end + notice.edits
                    around = near.setdefault(i, [])
                    if around and low <= around[-1][1]:
                        around[-1] = (min(low, around[-1][0]), max(high, around[-1][1]))
                    else:
                        around.append((low, high))
                elif (start == 0 or text[start - 1] == " ") and text[end:end + 1] in (" ", ""):
                    found.append(Place(i, start, end, 0))
        for i, ranges in near.items():
            for low, high in ranges:
                for match in self.patterns[i].finditer(text, low, high):
                    found.append(Place(i, *match.span(), sum(match.fuzzy_counts)))
        return found


_PLACE = "label string, exact boolean, start long, end long, first_word long, last_word long, edits int, similarity double"


def _search(notices: tuple[Notice, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(notices)
        kind = pa.struct([("label", pa.string()), ("exact", pa.bool_()), *((c, pa.int64()) for c in ("start", "end", "first_word", "last_word")),
                          ("edits", pa.int32()), ("similarity", pa.float64())])
        for batch in slices(batches, 500):
            counts, places = [], []
            for text in utf8_rows(recoded(batch.column(1), TERMS)):
                text = b" ".join(text.split()).decode()
                counts.append(text.count(" ") + 1 if text else 0)
                rows = []
                for place in sorted(finder.places(text), key=lambda p: (p.start, p.end, p.notice)):
                    notice = notices[place.notice]
                    rows.append((notice.label, not notice.edits, place.start, place.end, text.count(" ", 0, place.start + 1),
                                 text.count(" ", 0, place.end - 1), place.edits, 1 - place.edits / len(notice.text)))
                places.append([dict(zip((f.name for f in kind), row)) for row in rows])
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(kind))], names=["id", "n_words", "places"])
    return run


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NAMES + NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All places of ``notices`` in every text.

    One row per input row: doc_id, n_words and places.  A place has the label of
    its notice, whether the notice allows no edits (``exact``), start and end in
    characters of the text's words joined by single spaces, the first and last
    word it touches (from 0), its edits and its similarity (1 without edits).
    Words are runs of ASCII letters (A to Z in lower case), digits and
    characters outside ASCII.  Null and empty texts have no words and no places;
    rows that repeat an id are searched each by itself.
    """
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_search(notices), f"id long, n_words long, places array<struct<{_PLACE.replace(' ', ':').replace(',:', ', ')}>>")
            .withColumnRenamed("id", id_col))


def document_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of all documents of a folder: those whose names stand in the
    text (base_labels, with the number of places and their words) and those that
    notices add (labels).  ``score`` is the similarity of the best place, or 0."""
    found = find_notices(read_corpus(spark, folder))
    exact = F.filter("places", lambda p: p["exact"])
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda p: p["first_word"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda p: p["first_word"])).alias("last_word"),
        joined(exact).alias("base_labels"), joined(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["similarity"])), F.lit(0.0)).alias("score"))
