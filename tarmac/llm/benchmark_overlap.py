"""Finding and removing benchmark passages with an FM-index of each shard.

A shard is a run of documents in one task. Its words are numbered by the
benchmark's vocabulary, and every other word ends a run, as does a text's
end. A run shorter than the shortest phrase can't hold one and is left out.
The rest is sorted by suffix; the words before each suffix go into a wavelet
matrix, which answers how often a word occurs before a row. Benchmark phrases
are searched backwards, all at once, and their rows are walked to a sampled
position to learn where in the documents they lie.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tarmac.llm.texts import byte_table, documents, mapped, run_positions, slices, words_of

PHRASE_WORDS = 10

#: A benchmark's text goes to every task, so its size is checked first.
MOST_BENCHMARK_BYTES = 256 << 20

#: ASCII characters that part words: all but letters and digits.
SEPARATORS = bytes(b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

SAMPLE_EVERY = 8


class FMIndex:
    """Suffix order, wavelet matrix and sampled positions of a sequence of
    numbers in which 0 ends a run."""

    def __init__(self, text: np.ndarray):
        n = self.size = len(text)
        order = self._suffixes(text)
        before = text[order - 1] if n else text  # the first suffix follows the last 0
        self.before = before
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=int(text.max(initial=0)) + 1))])
        # A position is stored where it is a multiple of SAMPLE_EVERY or starts a run.
        self.sampled = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.place = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]
        self.levels, self.zeros = [], []
        rest = before
        for bit in reversed(range(int(text.max(initial=0)).bit_length())):
            ones = ((rest >> bit) & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)])))
            self.zeros.append(int(n - ones.sum()))
            rest = np.concatenate([rest[~ones], rest[ones]])

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """Suffixes in order, by doubling the compared length. Each 0 counts
        as a symbol of its own, so no comparison passes the end of a run."""
        ends = np.flatnonzero(text == 0)
        rank = text + len(ends)
        rank[ends] = np.arange(len(ends))
        width = 1
        while True:
            ahead = np.zeros_like(rank)
            ahead[:-width] = rank[width:]
            ahead[rank < len(ends)] = 0  # a 0 is already unique
            key = rank * (int(rank.max(initial=0)) + 1) + ahead
            order = np.argsort(key, kind="stable")
            fresh = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)]) if len(text) else key
            rank = np.empty_like(rank)
            rank[order] = fresh
            width *= 2
            if not len(text) or fresh[-1] == len(text) - 1:
                return order

    def rank(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each word stands before the suffixes above each row."""
        low, high = np.zeros_like(row), row
        for (bit, ones), zeros in zip(self.levels, self.zeros, strict=True):
            one = (word >> bit) & 1 == 1
            low, high = (np.where(one, zeros + ones[x], x - ones[x]) for x in (low, high))
        return high - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of rows that start with each phrase (one per line)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        for word in phrases.T[::-1]:
            known = np.minimum(word, len(self.first) - 2)
            absent = word != known
            low, high = (self.first[known] + self.rank(known, x) for x in (low, high))
            high = np.where(absent, low, high)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text positions of rows, walking back to a stored one."""
        out = np.zeros(len(rows), np.int64)
        left, steps = np.arange(len(rows)), 0
        while len(left):
            there = self.sampled[rows]
            out[left[there]] = self.samples[self.place[rows[there]]] + steps
            left, rows, steps = left[~there], rows[~there], steps + 1
            word = self.before[rows]
            rows = self.first[word] + self.rank(word, rows)
        return out


class Phrases:
    """The benchmark's phrases: every run of ``PHRASE_WORDS`` words of an
    item, or the whole item if it is shorter."""

    def __init__(self, items: list[tuple[str, str | None]], length: int = PHRASE_WORDS):
        texts = pa.array([text or "" for _, text in items], pa.string())
        words, bounds = words_of(mapped(texts, byte_table(SEPARATORS)))
        self.vocabulary = words.unique()
        numbers = pc.index_in(words, value_set=self.vocabulary).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        owners: dict[tuple, set[str]] = {}
        for (item, _), start, end in zip(items, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            row = tuple(numbers[start:end].tolist())
            for at in range(max(1, len(row) - length + 1)) if row else ():
                owners.setdefault(row[at : at + length], set()).add(str(item))
        self.groups = []  # (length, phrases of that length, the items of each)
        for size in sorted({len(p) for p in owners}):
            rows = [p for p in owners if len(p) == size]
            self.groups.append((size, np.array(rows, np.int64), [owners[p] for p in rows]))
        self.shortest = min((size for size, _, _ in self.groups), default=0)


def find_phrases(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[int, set[str]]]:
    """For each text its number of words; for all words of all texts whether a
    phrase covers them; the words' bounds by text; and each text's items."""
    words, bounds = words_of(mapped(texts, byte_table(SEPARATORS)))
    hit = np.zeros(len(words) + 1, np.int64)
    items: dict[int, set[str]] = {}
    if phrases.groups and len(words):
        found = pc.index_in(words, value_set=phrases.vocabulary)
        numbers = pc.fill_null(found, -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        # Runs of known words within one text, each followed by a 0.
        known = numbers > 0
        opens = known.copy()
        opens[1:] &= ~known[:-1]
        inner = bounds[(bounds > 0) & (bounds < len(words))]
        opens[inner] = known[inner]
        start = np.flatnonzero(opens)
        closes = np.concatenate([np.flatnonzero(~known), inner, [len(words)]])
        closes.sort()
        length = closes[np.searchsorted(closes, start, side="right")] - start
        start, length = start[length >= phrases.shortest], length[length >= phrases.shortest]
        at = run_positions(start, length + 1)  # one place more for the 0
        ends = np.cumsum(length + 1) - 1
        text = numbers[np.minimum(at, len(words) - 1)]
        text[ends] = 0
        index = FMIndex(text) if len(text) else None
        for size, rows, owners in phrases.groups if index else ():
            low, high = index.search(rows)
            count = np.maximum(high - low, 0)
            phrase = np.repeat(np.arange(len(rows)), count)
            word = at[index.locate(run_positions(low, count))]
            np.add.at(hit, word, 1)
            np.add.at(hit, word + size, -1)
            text_of = np.searchsorted(bounds, word, side="right") - 1
            for t, p in np.unique(np.stack([text_of, phrase], 1), axis=0).tolist():
                items.setdefault(t, set()).update(owners[p])
    return np.diff(bounds), np.cumsum(hit)[:-1] > 0, bounds, items


def without_words(text: str, covered: np.ndarray) -> str:
    """Cut out each run of covered words, from its first to its last
    character."""
    spans = [m.span() for m in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
    kept, at = [], 0
    for first, last in edges.reshape(-1, 2).tolist():
        kept.append(text[at : spans[first][0]])
        at = spans[last - 1][1]
    return "".join([*kept, text[at:]])


def benchmark_items(benchmark: DataFrame) -> list[tuple[str, str | None]]:
    """A benchmark's items, after a check that they fit every task."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MOST_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; split its items and call this once for each part")
    return [tuple(row) for row in items.collect()]


def with_overlap(docs: DataFrame, benchmark: DataFrame, name: str = "overlap") -> DataFrame:
    """Add a struct column with ``n_words``, ``n_hit`` (words inside a
    benchmark phrase), ``items`` (ids of the items found, sorted) and
    ``clean_text`` (the text without those words; null if none was found).

    A null or empty text has no words. Other columns stay as they are; one
    already called ``name`` is replaced. An empty benchmark finds nothing.
    """
    sent = docs.sparkSession.sparkContext.broadcast(benchmark_items(benchmark))

    @arrow_udf("n_words long, n_hit long, items array<string>, clean_text string")
    def search(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        phrases = Phrases(sent.value)
        for part in parts:
            rows: list[dict] = []
            for batch in slices(pa.RecordBatch.from_arrays([part], ["text"])):
                texts = batch.column("text")
                counts, covered, bounds, items = find_phrases(texts, phrases)
                for i, n in enumerate(counts.tolist()):
                    own = covered[bounds[i] : bounds[i + 1]]
                    row = {"n_words": n, "n_hit": int(own.sum()), "items": sorted(items.get(i, ())), "clean_text": None}
                    if i in items:
                        row["clean_text"] = without_words(texts[i].as_py(), own)
                    rows.append(row)
            yield pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("clean_text", pa.string())]))

    return docs.withColumn(name, search(F.col("text").cast("string")))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    found = with_overlap(documents(spark, source_dir).select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )
