"""Shared pieces of the text operators: reading documents, cutting Arrow
batches into pieces of bounded size, and splitting texts into words.

Texts are handled as Arrow arrays, so a batch of documents is split by
compiled code instead of a Python loop over its words.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import shared_dir

#: Bytes of text that one step of a task holds as words at a time.
SLICE_BYTES = 8 << 20

#: The six ASCII white-space characters: space, tab, line feed, vertical tab,
#: form feed and carriage return.
SPACES = b" \t\n\x0b\x0c\r"


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that most operators read, with a null text as an empty
    one."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def keep_table(frame: DataFrame, label: str, group_bytes: int = 128 << 20, compression: str = "snappy") -> DataFrame:
    """Write a table to the shared folder and read it back: later jobs start
    from the files, so a lost executor never costs the work before them. A
    writing task holds up to ``group_bytes`` in memory."""
    spark = frame.sparkSession
    path = f"{shared_dir(spark)}/text-{label}-{uuid.uuid4().hex[:12]}"
    frame.write.option("parquet.block.size", group_bytes).parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


def byte_table(blank: bytes, lower: bool = True) -> np.ndarray:
    """A 256-entry table that maps A-Z to a-z and the bytes of ``blank`` to a
    space."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(blank)] = 32
    return table


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts pass ``most`` bytes; a longer text stands
    alone, whole."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(at, to - at)
        at = to


def mapped(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """The texts with every byte replaced by its entry of ``table``. Entries
    above 127 must map to themselves, so the result stays valid UTF-8."""
    texts = pa.concat_arrays([texts.cast(pa.string())])  # drops a slice's offset
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    if data is None:
        return texts
    changed = table[np.frombuffer(data, dtype=np.uint8)]
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(changed), offset=texts.offset)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, one after the other, and for text i the range
    ``bounds[i]:bounds[i + 1]`` of its words. White space is ASCII's."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    full = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    if full.all():
        return words, ends.astype(np.int64)
    seen = np.concatenate([[0], np.cumsum(full, dtype=np.int64)])
    return words.filter(pa.array(full)), seen[ends]


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash for each word, the same in every process."""
    from pandas.util import hash_array

    if not len(words):
        return np.zeros(0, np.uint64)
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
    return hash_array(distinct, categorize=False)[coded.indices.to_numpy()]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_positions(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one run after the
    other."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(total)
