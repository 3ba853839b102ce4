"""Reading the corpus and handing tables from one job to the next."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from codetrail.session import run_dir

# The white space that separates words: space, tab, line feed, vertical tab,
# form feed and carriage return.  bytes.split() without arguments cuts at
# exactly these.
SPACE = b" \t\n\x0b\x0c\r"


#: Texts, and bytes of them, that travel to a task's Python side at once.  Spark's
#: defaults are meant for numbers; whole documents would fill an executor.
BATCH_ROWS, BATCH_BYTES = 2_000, 8 << 20


def _fit_batches(spark: SparkSession) -> None:
    name = "spark.sql.execution.arrow.max{}PerBatch"
    if int(spark.conf.get(name.format("Records"))) > BATCH_ROWS:
        spark.conf.set(name.format("Records"), str(BATCH_ROWS))
    spark.conf.set(name.format("Bytes"), str(BATCH_BYTES))


def release_memory() -> None:
    """Give unused memory back to the system.

    Spark keeps a task's Python process for later tasks, also of other stages;
    what its allocators hold would be missing there.
    """
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL(None).malloc_trim(0)
    except AttributeError:  # only glibc has it
        pass


def read_corpus(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """A table of the folder.  Also limits the session's Arrow batches, in rows and
    bytes, to what fits a task that works on whole texts."""
    _fit_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in the shared folder.

    Later jobs read its columns one by one, nothing is computed twice, and a
    lost executor costs a read instead of a recomputation.
    """
    spark = df.sparkSession
    _fit_batches(spark)
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def utf8_rows(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text of an Arrow column, without decoding them."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixer (splitmix64's last steps): near inputs, far outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 2_000) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, so that what a task derives from a batch stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        del batch
        release_memory()


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of a partition that is sorted by ``keys``, one after another.

    For work with a costly start, such as loading a tokenizer, that a function
    called for each group would repeat.
    """
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        groups = [group for _, group in frame.groupby(keys, dropna=False, sort=False)]
        yield from groups[:-1]
        rest = groups[-1] if groups else None
    if rest is not None:
        yield rest
    release_memory()


def recoded(texts: pa.Array, table: bytes) -> pa.Array:
    """Texts with every byte replaced by ``table`` (of 256 bytes); null is an empty text.

    The table must leave bytes from 128 on as they are, so that texts stay UTF-8.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = data.slice(ends[0], ends[-1] - ends[0]).to_pybytes() if data is not None and len(texts) else b""
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends - ends[:1]), pa.py_buffer(data.translate(table))])


#: Letters in lower case and digits stay, as do all characters outside ASCII; the rest of ASCII separates terms.
TERMS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


class Words(NamedTuple):
    """The words of some texts: each distinct word once, and where it occurs."""

    distinct: pa.Array
    index: np.ndarray  # for every word in order, its place in ``distinct``
    counts: np.ndarray  # words of each text

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word in order."""
        import xxhash
        words = utf8_rows(self.distinct)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[self.index]

    def ends(self) -> np.ndarray:
        return np.cumsum(self.counts)

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        """``values`` (one for every word) cut into texts."""
        return np.split(values, self.ends()[:-1]) if len(self.counts) else []


def split_words(texts: pa.Array) -> Words:
    """Cut texts at white space; null is an empty text."""
    texts = pc.ascii_trim_whitespace(texts.fill_null(""))
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    words = words.filter(pc.greater(pc.binary_length(words), 0))  # an empty text splits into one empty word
    counts = np.where(pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0,
                      pc.list_value_length(parts).to_numpy(zero_copy_only=False), 0)
    coded = words.dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), counts.astype(np.int64))
