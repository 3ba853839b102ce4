"""Token counts under a sentencepiece model.

Pieces of such a model hold spaces only at their start, so a text falls apart
before every run of spaces and each distinct word is encoded once per batch.
Huge texts are cut into overlapping chunks that are encoded with offsets on
many executors.  Neighbouring chunks are spliced at a token boundary that both
of them prove; where an overlap has none, it is widened until one is found.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetrail.llm.splicing import Tokens, meeting
from codetrail.llm.texts import read_corpus, slices, whole_groups

#: Longer texts are cut; chunks share ``OVERLAP`` characters.
CHUNK_CHARS, OVERLAP = 32_768, 256


def load_pieces(path: str):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=path)


def piece_counts(model, texts: pa.Array) -> np.ndarray:
    """Tokens of each text."""
    texts = pc.replace_substring(texts.fill_null(""), "▁", " ")  # the model's own sign for a space
    plain = pc.split_pattern(texts, " ")
    sizes = pc.list_value_length(plain).to_numpy(zero_copy_only=False).astype(np.int64)
    words = plain.flatten().dictionary_encode()
    counts = np.empty(len(words.dictionary), np.int64)
    for start in range(0, len(counts), 20_000):
        found = model.encode(words.dictionary.slice(start, 20_000).to_pylist(), num_threads=1)
        counts[start:start + len(found)] = list(map(len, found))
    done = np.concatenate([[0], np.cumsum(counts[words.indices.to_numpy(zero_copy_only=False)])])
    total = np.diff(done[np.concatenate([[0], np.cumsum(sizes)])])
    # runs of spaces are tokens too: such texts are cut before each run
    spaced = pc.match_substring_regex(texts, "^ |  | $").to_numpy(zero_copy_only=False)
    for at in np.flatnonzero(spaced):
        units = [u[1:] for u in re.findall(" +[^ ]*", " " + texts[at].as_py())]
        total[at] = sum(map(len, model.encode([u for u in units if u], num_threads=1))) + (units[-1] == "")
    return total


def _tokens(model, text: str) -> Tokens:
    found = model.encode(text, return_type="proto").pieces
    # the library gives places in bytes
    chars = np.cumsum([0, *((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)]).tolist()
    return Tokens([p.id for p in found], [chars[p.begin] for p in found], [chars[p.end] for p in found])


def spliced_count(encode, text: str, chunks: list[tuple[int, Tokens]], overlap: int = OVERLAP) -> int:
    """Tokens of ``text`` from its chunks, given as start and tokens."""
    ids, starts, ends = map(list, chunks[0][1])
    for start, tokens in chunks[1:]:
        right, left = tokens.moved(start), Tokens(ids, starts, ends)
        at, bridge, width = meeting(left, right), Tokens([], [], []), overlap
        while at is None:
            width *= 2
            low, high = max(0, start - width), min(len(text), start + width)
            seen = encode(text[low:high]).moved(low)
            enter = (0, 0) if low == 0 else meeting(left, seen)
            leave = (len(seen.ids), len(right.ids)) if high == len(text) else meeting(seen, right)
            if enter and leave and enter[1] <= leave[0]:
                at, bridge = (enter[0], leave[1]), seen.part(enter[1], leave[0])
        for kept, between, new in zip((ids, starts, ends), bridge, right):
            del kept[at[0]:]
            kept += between
            kept += new[at[1]:]
    return len(ids)


def count_tokens(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 4096,
                 chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP) -> DataFrame:
    """Size of every text in bytes and in tokens, and whether it is over ``limit`` tokens.

    One row per input row: doc_id, n_bytes, n_tokens, over_limit.  Null texts
    count as empty and have no tokens; rows that repeat an id are counted each.
    ``model`` is the path of the sentencepiece file on every executor.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in slices(batches, 5_000):
            yield pa.record_batch([batch.column(0), pc.binary_length(batch.column(1)).cast(pa.int64()),
                                   pa.array(piece_counts(pieces, batch.column(1)))], names=["id", "n_bytes", "n_tokens"])

    def chunked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = load_pieces(model)
        # a chunk has thousands of tokens: few chunks at a time
        for frame in (whole.iloc[i:i + 16] for whole in frames for i in range(0, len(whole), 16)):
            tokens = [_tokens(pieces, t) for t in frame["text"]]
            yield frame.assign(**{name: [getattr(t, name) for t in tokens] for name in Tokens._fields})

    def spliced(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = load_pieces(model)
        for rows in whole_groups(frames, ["id", "text_hash"]):
            chunks = rows.drop_duplicates("start").sort_values("start")
            text = "".join(t[:chunk_chars] for t in chunks["text"])
            n = spliced_count(lambda part: _tokens(pieces, part), text,
                              [(r.start, Tokens(list(r.ids), list(r.starts), list(r.ends))) for r in chunks.itertuples()], overlap)
            # a row that occurs several times brought its chunks as often
            yield pd.DataFrame({"id": chunks["id"].iloc[:1].repeat(len(rows) // len(chunks)), "n_bytes": len(text.encode()), "n_tokens": n})

    kind = "id long, n_bytes long, n_tokens long"
    small = docs.filter(F.length("text") <= chunk_chars).mapInArrow(short, kind)
    huge = (docs.filter(F.length("text") > chunk_chars)
            .select(F.col("id").cast("string").alias("id"), F.xxhash64("text").alias("text_hash"), "text",  # pandas has no null integers
                    F.explode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk_chars))).alias("start"))
            .select("id", "text_hash", "start", F.substring("text", F.col("start") + 1, F.lit(chunk_chars + overlap)).alias("text"))
            .repartition("id", "text_hash", "start")
            .mapInPandas(chunked, "id string, text_hash long, start int, text string, ids array<int>, starts array<int>, ends array<int>")
            .repartition("id", "text_hash").sortWithinPartitions("id", "text_hash").mapInPandas(spliced, kind.replace("id long", "id string"))
            .withColumn("id", F.col("id").cast("long")))
    return small.unionByName(huge).select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents of a folder.  ``tokenizers`` is the folder
    of tokenizer files, by default the one that TOKENIZER_DIR names."""
    return count_tokens(read_corpus(spark, folder), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
