"""Encoding to BPE token ids and back, for tokenizers that split at white space.

A text of ordinary length is cut at white space, where such a tokenizer always
splits, and a task encodes a word once and remembers it.  A long text is
halved until its pieces are short, wherever that cuts it, and the pieces are
encoded in parallel.  Neighbours are then joined like a tree: the text around
each join is encoded again, in growing windows, until the window agrees with
both sides, token by token.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetrail.llm.splicing import Tokens, meeting
from codetrail.llm.texts import SPACE, read_corpus, slices, split_words, whole_groups

#: Texts of more characters are halved.
PIECE_CHARS = 16_384
#: Characters on each side of a join in the first window.
WINDOW = 32
_WHITE = SPACE.decode()


def load_tokenizer(path: str):
    """A tokenizer that uses one core, as Spark runs a task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


#: Words whose tokens a task remembers at once.
WORDS_KEPT = 200_000


class WordIds:
    """Token ids of texts; a task encodes a word once and then remembers its ids."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self.words, self.starts, self.lengths, self.ids = pa.array([], pa.string()), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)

    def _learn(self, words: pa.Array) -> None:
        lengths, ids = [self.lengths], [self.ids]
        for start in range(0, len(words), 5_000):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words.slice(start, 5_000).to_pylist(), add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.int32, int(lengths[-1].sum())))
        self.words, self.lengths, self.ids = pa.concat_arrays([self.words, words]), np.concatenate(lengths), np.concatenate(ids)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        distinct = words.distinct.cast(pa.string())
        if len(self.words) > WORDS_KEPT:
            self._forget()
        self._learn(distinct.filter(pc.invert(pc.is_in(distinct, self.words))))
        known = pc.index_in(distinct, self.words).to_numpy(zero_copy_only=False)[words.index]
        each = self.lengths[known]
        done = np.concatenate([[0], np.cumsum(each)])
        places = np.repeat(self.starts[known] - done[:-1], each) + np.arange(done[-1])
        ends = done[np.concatenate([[0], words.ends()])]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(self.ids[places]))


class Decoder:
    """Texts of token ids; special tokens are kept."""

    def __init__(self, tokenizer):
        self.tokens = pa.array(map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())), pa.string())
        # without a decoder a text is its tokens, joined by spaces, and these are enough
        self.tokenizer = None if tokenizer.decoder is None else tokenizer

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        if self.tokenizer:
            return pa.array(self.tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), self.tokens.take(ids.flatten())), " ")


class Piece(NamedTuple):
    """An encoded stretch of text.  Its first and last words may have been cut;
    without white space there is one word only, and ``middle`` is None."""

    first: str
    first_tokens: Tokens
    middle: list[int] | None
    last: str
    last_tokens: Tokens


Encode = Callable[[str], Tokens]


def join_words(encode: Encode, left: str, left_tokens: Tokens, right: str, right_tokens: Tokens,
               window: int = WINDOW) -> Tokens:
    """Tokens of ``left + right`` from the tokens of both."""
    if not left or not right:
        return left_tokens if left else right_tokens
    text, cut = left + right, len(left)
    right_tokens = right_tokens.moved(cut)
    while True:
        low, high = max(0, cut - window), min(len(text), cut + window)
        seen = encode(text[low:high]).moved(low)
        enter = (0, 0) if low == 0 else meeting(left_tokens, seen)
        leave = (len(seen.ids), len(right_tokens.ids)) if high == len(text) else meeting(seen, right_tokens)
        if enter and leave and enter[1] <= leave[0]:
            return left_tokens.part(None, enter[0]) + seen.part(enter[1], leave[0]) + right_tokens.part(leave[1], None)
        window *= 2


def join_pieces(encode: Encode, a: Piece, b: Piece) -> Piece:
    tokens = join_words(encode, a.last, a.last_tokens, b.first, b.first_tokens)
    word = a.last + b.first
    if a.middle is None and b.middle is None:
        return Piece(word, tokens, None, word, tokens)
    if a.middle is None:
        return Piece(word, tokens, b.middle, b.last, b.last_tokens)
    if b.middle is None:
        return Piece(a.first, a.first_tokens, a.middle, word, tokens)
    return Piece(a.first, a.first_tokens, a.middle + tokens.ids + b.middle, b.last, b.last_tokens)


def join_tree(encode: Encode, pieces: list[Piece]) -> list[int]:
    while len(pieces) > 1:
        pieces = [join_pieces(encode, *pieces[i:i + 2]) if i + 1 < len(pieces) else pieces[i]
                  for i in range(0, len(pieces), 2)]
    only = pieces[0]
    return only.first_tokens.ids + ([] if only.middle is None else only.middle + only.last_tokens.ids)


def _with_places(tokenizer) -> Encode:
    def encode(text: str) -> Tokens:
        found = tokenizer.encode(text, add_special_tokens=False)
        return Tokens(found.ids, [s for s, _ in found.offsets], [e for _, e in found.offsets])
    return encode


def encode_pieces(tokenizer, word_ids: WordIds, texts: list[str]) -> list[Piece]:
    encode = _with_places(tokenizer)
    edges, middles = [], []
    for text in texts:
        parts = text.encode().split()
        # white space at an end means that the word there was not cut: an empty word stands for it
        if not parts or text[0] in _WHITE:
            parts.insert(0, b"")
        if text[-1:] and text[-1] in _WHITE:
            parts.append(b"")
        edges.append((parts[0].decode(), parts[-1].decode(), len(parts) == 1))
        middles.append(b" ".join(parts[1:-1]).decode())
    ids = word_ids(pa.array(middles, pa.string())).to_pylist()
    return [Piece(first, encode(first), None if whole else middle, last, encode(last))
            for (first, last, whole), middle in zip(edges, ids)]


#: Ids pass pandas as text: integers with nulls would become floating point.
_PIECE = ("id string, text_hash long, pieces int, piece int, first string, last string, whole boolean, middle array<int>, "
          + ", ".join(f"{w}_{c} array<int>" for w in ("first", "last") for c in ("ids", "starts", "ends")))


def _encode_short(path: str, decoded: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(path)
        word_ids, decode = WordIds(tokenizer), Decoder(tokenizer) if decoded else None
        for batch in slices(batches, 500):  # every token takes some 30 bytes on the way
            ids = word_ids(batch.column(1))
            yield pa.record_batch({"id": batch.column(0), "ids": ids} | ({"text": decode(ids)} if decode else {}))
    return run


def _encode_pieces(path: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(path)
        word_ids = WordIds(tokenizer)
        # a piece has thousands of tokens: few pieces at a time
        for frame in (whole.iloc[i:i + 64] for whole in frames for i in range(0, len(whole), 64)):
            rows = [(p.first, p.last, p.middle is None, p.middle or [], *p.first_tokens, *p.last_tokens)
                    for p in encode_pieces(tokenizer, word_ids, frame["text"].tolist())]
            names = [c.split()[0] for c in _PIECE.split(", ")[4:]]
            yield pd.concat([frame.drop(columns="text").reset_index(drop=True), pd.DataFrame(rows, columns=names)], axis=1)
    return run


def _join_texts(path: str, decoded: bool):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(path)
        encode, decode = _with_places(tokenizer), Decoder(tokenizer) if decoded else None
        for pieces in whole_groups(frames, ["id", "text_hash"]):
            copies = len(pieces) // int(pieces["pieces"].iloc[0])  # of a row that occurs more than once
            found = [Piece(r.first, Tokens(*map(list, (r.first_ids, r.first_starts, r.first_ends))), None if r.whole else list(r.middle),
                           r.last, Tokens(*map(list, (r.last_ids, r.last_starts, r.last_ends))))
                     for r in pieces.drop_duplicates("piece").sort_values("piece").itertuples()]
            ids = join_tree(encode, found)
            text = {"text": decode(pa.array([ids], pa.list_(pa.int32())))[0].as_py()} if decode else {}
            yield pd.DataFrame({"id": pieces["id"].iloc[:1].repeat(copies), "ids": [ids] * copies} | text)
    return run


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 piece_chars: int = PIECE_CHARS, decoded: bool = False) -> DataFrame:
    """Token ids of every text, as the library gives them for the whole text.

    One row per input row, with columns doc_id and ids; ``decoded`` adds text,
    decoded from the ids by the task that has them.  Null and empty texts
    have no tokens; rows that repeat an id are encoded each by its own text.
    ``tokenizer`` is the path of its file on every executor.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = "ids array<int>" + (", text string" if decoded else "")
    short = docs.filter(F.length("text") <= piece_chars).mapInArrow(_encode_short(tokenizer, decoded), f"id long, {found}")
    # halving until pieces are short enough gives a power of two of them
    count = F.pow(2, F.ceil(F.log2(F.length("text") / piece_chars))).cast("int")
    size = F.ceil(F.length("text") / F.col("pieces")).cast("int")
    long = (docs.filter(F.length("text") > piece_chars).withColumn("pieces", count)
            .select(F.col("id").cast("string").alias("id"), F.xxhash64("text").alias("text_hash"), "pieces", size.alias("size"), "text",
                    F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
            .select("id", "text_hash", "pieces", "piece", F.substring("text", F.col("piece") * F.col("size") + 1, F.col("size")).alias("text"))
            .repartition("id", "text_hash", "piece")
            .mapInPandas(_encode_pieces(tokenizer), _PIECE)
            .repartition("id", "text_hash").sortWithinPartitions("id", "text_hash")
            .mapInPandas(_join_texts(tokenizer, decoded), f"id string, {found}")
            .withColumn("id", F.col("id").cast("long")))
    return short.unionByName(long).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``encoded`` (id and token ids) with the decoded text; special tokens are kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = Decoder(load_tokenizer(tokenizer))
        for batch in slices(batches, 500):
            yield pa.record_batch([*batch.columns, decode(batch.column(1))], names=["id", "ids", "text"])
    return (encoded.select(F.col(id_col).cast("long").alias("id"), F.col(ids_col).alias("ids"))
            .mapInArrow(run, "id long, ids array<int>, text string")
            .select(F.col("id").alias(id_col), F.col("ids").alias(ids_col), "text"))


def token_digests(docs: DataFrame, tokenizer: str, *more: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 digests of the token ids and of the decoded text.

    ``more`` may name ids and text, to have these too.
    """
    return encode_texts(docs, tokenizer, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"), *more)


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token digests of all documents of a folder.  ``tokenizers`` is the folder
    of tokenizer files, by default the one that TOKENIZER_DIR names."""
    return token_digests(read_corpus(spark, folder), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
