"""Token ids on disk in 64-bit words, several ids to a word.

Each word has a four-bit selector and 60 bits for equally wide ids; the
selector says how many ids the word holds. A run of 1 to 240 zeros takes a
word of its own kind. Ids that need more than 60 bits do not occur, as ids
have 32; an id that no remaining layout holds fills a word alone.

A file is a sequence of blocks of at most ``BLOCK_IDS`` ids. Its footer lists
each block's first word and first id, so a reader decodes any block alone,
all words of one selector at a time. Files follow each other in ascending
document order.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.subwords import subword_encoder, tokenizer_path
from tarmac.llm.texts import documents, id_and_text, keep_table
from tarmac.session import shared_dir

END_ID = 1
MAGIC = b"TOKIDS01"
BLOCK_IDS = 1 << 17
FILE_IDS = 1 << 23

#: Selector s packs COUNTS[s] ids of 60 // COUNTS[s] bits. Selector 0 is the
#: escape: its other 60 bits hold the length of a run of zeros.
COUNTS = (0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
LONGEST_RUN = 240


def pack(ids: np.ndarray) -> np.ndarray:
    """Pack ids of up to 60 bits into 64-bit words.

    Works out for every position how many of the following ids each layout
    holds, takes the fullest, then walks the chosen starts.
    """
    ids = np.ascontiguousarray(ids, dtype=np.uint64)
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64)
    best = np.full(n, len(COUNTS) - 1, np.int64)
    for selector in range(len(COUNTS) - 2, 0, -1):
        count = COUNTS[selector]
        if count > n:
            continue
        wide = np.concatenate([[0], np.cumsum(ids >= (1 << (60 // count)))])
        fits = np.flatnonzero(wide[count:] == wide[:-count])
        if not len(fits):
            break  # a narrower layout can't fit where a wider one doesn't
        best[fits] = selector
    takes = np.array(COUNTS)[best]
    zero = ids == 0
    if zero.any():
        stop = np.where(zero, n, np.arange(n))
        run = np.minimum(np.minimum.accumulate(stop[::-1])[::-1] - np.arange(n), LONGEST_RUN)
        longer = run > takes
        best[longer], takes[longer] = 0, run[longer]
    starts, at, steps = [], 0, takes.tolist()
    while at < n:
        starts.append(at)
        at += steps[at]
    start = np.array(starts)
    chosen = best[start]
    words = chosen.astype(np.uint64) << np.uint64(60)
    escape = chosen == 0
    words[escape] |= takes[start[escape]].astype(np.uint64)
    for selector in np.unique(chosen[~escape]):
        count, rows = COUNTS[selector], chosen == selector
        shifts = np.arange(count, dtype=np.uint64) * np.uint64(60 // count)
        words[rows] |= np.bitwise_or.reduce(ids[start[rows][:, None] + np.arange(count)] << shifts, axis=1)
    return words


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids in a sequence of packed words, as unsigned 64-bit numbers."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array(COUNTS)[selector]
    escape = selector == 0
    counts[escape] = (words[escape] & np.uint64(0xFFFF)).astype(np.int64)
    first = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for s in np.unique(selector[~escape]):
        count, rows = COUNTS[s], selector == s
        width = 60 // count
        shifts = np.arange(count, dtype=np.uint64) * np.uint64(width)
        ids[first[rows][:, None] + np.arange(count)] = (words[rows][:, None] >> shifts) & np.uint64((1 << width) - 1)
    return ids


def file_bytes(ids: np.ndarray) -> bytes:
    """A whole file: magic, packed blocks, the blocks' first words and first
    ids, the number of blocks."""
    out, index, at = BytesIO(), [], 0
    out.write(MAGIC)
    for start in range(0, len(ids), BLOCK_IDS):
        words = pack(ids[start : start + BLOCK_IDS])
        index.append((at, start))
        out.write(words.astype("<u8").tobytes())
        at += len(words)
    out.write(np.array([*index, (at, len(ids))], dtype="<u8").tobytes())
    out.write(len(index).to_bytes(8, "little"))
    return out.getvalue()


class TokenFile:
    """Reads ranges of ids from a file, decoding only the blocks they touch."""

    def __init__(self, path: str):
        from pyarrow import fs

        system, name = fs.FileSystem.from_uri(path)
        self.source = system.open_input_file(name)
        size = self.source.size()
        blocks = int.from_bytes(self.source.read_at(8, size - 8), "little")
        footer = self.source.read_at(16 * (blocks + 1), size - 8 - 16 * (blocks + 1))
        self.index = np.frombuffer(footer, "<u8").reshape(-1, 2).astype(np.int64)
        self.held: tuple[int, np.ndarray] = (-1, np.zeros(0, np.uint32))

    def _block(self, k: int) -> np.ndarray:
        if self.held[0] != k:
            (first, _), (last, _) = self.index[k], self.index[k + 1]
            data = self.source.read_at(8 * int(last - first), len(MAGIC) + 8 * int(first))
            self.held = k, unpack(np.frombuffer(data, "<u8")).astype(np.uint32)
        return self.held[1]

    def read(self, start: int, count: int) -> np.ndarray:
        if not count:
            return np.zeros(0, np.uint32)
        firsts = self.index[:, 1]
        parts, end = [], start + count
        k = int(np.searchsorted(firsts, start, side="right")) - 1
        while start < end:
            to = min(end, int(firsts[k + 1]))
            parts.append(self._block(k)[start - firsts[k] : to - firsts[k]])
            start, k = to, k + 1
        return np.concatenate(parts)

    def close(self) -> None:
        self.source.close()


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, file_ids: int = FILE_IDS) -> DataFrame:
    """Encode documents in ascending ``doc_id`` order into files under
    ``folder`` and return where each document lies: ``doc_id``, ``file``,
    ``first`` (in its file) and ``n_tokens`` with the end id. Sorted by name,
    the files follow the documents' order.

    A null text is empty and takes the end id alone; null ids come first, and
    rows with equal ids follow by text. A task that runs again writes new
    files, and the returned table names only those of the task that counted.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        from pyspark import TaskContext

        encoder, part, files = subword_encoder(tokenizer), TaskContext.get().partitionId(), 0
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        held: list[np.ndarray] = []
        spans: list[tuple[list, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            name = f"{part:06d}-{files:06d}-{uuid.uuid4().hex}.ids"
            with system.open_output_stream(f"{root}/{name}") as out:
                out.write(file_bytes(np.concatenate(held)))
            counts = np.concatenate([c for _, c in spans])
            ids = pa.array([i for ids, _ in spans for i in ids], pa.int64())
            firsts = np.cumsum(counts) - counts
            held.clear(), spans.clear()
            n = len(counts)
            return pa.RecordBatch.from_arrays(
                [ids, pa.array([name] * n), pa.array(firsts), pa.array(counts)], ["doc_id", "file", "first", "n_tokens"]
            )

        size = 0
        for batch, ids, bounds in encoder.parts(batches):
            held.append(np.insert(ids, bounds[1:], END_ID))
            spans.append((batch.column("doc_id").to_pylist(), np.diff(bounds) + 1))
            size += len(held[-1])
            if size >= file_ids:
                yield flush()
                size, files = 0, files + 1
        if spans:
            yield flush()

    # Ranges are found from a sample of the ids alone; texts stay out of it.
    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = ordered.mapInArrow(write, "doc_id long, file string, first long, n_tokens long")
    return keep_table(written, "token-spans")


def with_starts(spans: DataFrame) -> DataFrame:
    """Add ``start``, the ids of all documents before. Sums run over one row
    per file first, so no task sees every document."""
    files = spans.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("ids").over(earlier), F.lit(0))
    return spans.join(files.select("file", before.alias("before")), "file").withColumn("start", F.col("before") + F.col("first")).drop("before")


def read_back(spans: DataFrame, folder: str) -> DataFrame:
    """Read every document's ids from the files and digest them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            sums = []
            columns = (batch.column(c).to_pylist() for c in ("file", "first", "n_tokens"))
            for file, first, count in zip(*columns, strict=True):
                if file != name:
                    if source:
                        source.close()
                    name, source = file, TokenFile(f"{folder}/{file}")
                sums.append(zlib.crc32(source.read(first, count).astype("<u4").tobytes()))
            columns = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
        if source:
            source.close()

    return spans.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as packed token ids, read the files back and return
    where each document starts, its length and a checksum of its ids."""
    folder = f"{shared_dir(spark)}/token-ids-{uuid.uuid4().hex[:12]}"
    spans = write_token_files(documents(spark, source_dir), tokenizer_path(), folder)
    return read_back(with_starts(spans).repartition("file").sortWithinPartitions("file", "first"), folder)
