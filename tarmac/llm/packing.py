"""Packing documents into training sequences with lexical neighbours.

Documents go to shards of a bounded number of tokens by their content: by the
subword ids that weigh most in them, so related documents meet wherever they
lie in the input. Each shard has an inverted index over its own subword ids
with BM25 weights. The longest unused document opens a sequence; its closest
unused neighbours fill the window in order. A document that does not fit is
cut, and its rest opens the next sequence, so only a shard's last sequence
can have padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tarmac.llm.subwords import SubwordEncoder, subword_encoder, tokenizer_path
from tarmac.llm.texts import documents, id_and_text, keep_table, mixed, run_positions, slices

WINDOW = 2048
END_ID = 1

#: Words whose ids a worker keeps: fewer than usual, as it also writes the ids of
#: whole texts.
KEPT_WORDS = 1_000_000

#: Tokens of a shard, unless one document has more.
SHARD_TOKENS = 4 << 20

#: An id in at least this share of a shard's documents has a full row of
#: weights, which is faster to add up than a list of documents.
FULL_ROW = 1 / 8

SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def distinct_ids(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct ids, by id and document: the id, the document
    and how often it holds the id."""
    doc = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    found, times = np.unique((ids.astype(np.uint64) << np.uint64(32)) | doc, return_counts=True)
    return (found >> np.uint64(32)).astype(np.int64), (found & np.uint64(0xFFFFFFFF)).astype(np.int64), times


def rarity(found_in: np.ndarray, size: int) -> np.ndarray:
    return np.log1p((size - found_in + 0.5) / (found_in + 0.5))


class ShardIndex:
    """BM25 over the documents of one shard, given as one array of ids."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray):
        size, lengths = len(bounds) - 1, np.diff(bounds)
        term, docs, times = distinct_ids(ids, lengths)
        terms, first = np.unique(term, return_index=True)
        found_in = np.diff(np.append(first, len(term)))
        damped = times + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths[docs] / max(1.0, lengths.mean()))
        weights = (np.repeat(rarity(found_in, size), found_in) * times * (SATURATION + 1) / damped).astype(np.float32)
        # Only ids of several documents make neighbours; every document has the end.
        shared = np.repeat((found_in > 1) & (terms != END_ID), found_in)
        at = np.repeat(np.arange(len(terms)), found_in)[shared]
        self.docs, self.weights = docs[shared], weights[shared]
        self.terms_of = at[np.argsort(self.docs, kind="stable")]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(self.docs, minlength=size))])
        full = found_in >= max(2, size * FULL_ROW)
        self.row_of = np.where(full, np.cumsum(full) - 1, -1)
        self.rows = np.zeros((int(full.sum()), size), np.float32)
        in_row = full[at]
        self.rows[self.row_of[at[in_row]], self.docs[in_row]] = self.weights[in_row]
        self.docs, self.weights = self.docs[~in_row], self.weights[~in_row]
        self.bounds = np.concatenate([[0], np.cumsum(np.bincount(at[~in_row], minlength=len(terms)))])
        self.left = np.arange(size)

    def _drop_used(self, unused: np.ndarray) -> None:
        """Keep only the unused documents in the index."""
        kept = unused[self.left]
        place = np.cumsum(kept) - 1
        self.left, self.rows = self.left[kept], self.rows[:, kept]
        stay = kept[self.docs]
        self.bounds = np.concatenate([[0], np.cumsum(stay)])[self.bounds]
        self.docs, self.weights = place[self.docs[stay]], self.weights[stay]

    def neighbours(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """All documents unused at the start that share an id with the seed,
        best first; ties by position."""
        if 2 * np.count_nonzero(unused) < len(self.left):
            self._drop_used(unused)
        terms = self.terms_of[self.starts[seed] : self.starts[seed + 1]]
        first = self.bounds[terms]
        at = run_positions(first, self.bounds[terms + 1] - first)
        scores = np.bincount(self.docs[at], weights=self.weights[at], minlength=len(self.left))
        common = np.zeros(len(self.left), np.float32)
        for row in self.row_of[terms[self.row_of[terms] >= 0]].tolist():
            common += self.rows[row]
        scores = np.where(unused[self.left], scores + common, 0)
        least = np.partition(scores, -32)[-32] if len(scores) > 32 else 0
        for part in (scores >= least) & (scores > 0), (scores < least) & (scores > 0):
            found = np.flatnonzero(part)
            yield from self.left[found[np.argsort(-scores[found], kind="stable")]].tolist()


def pack_shard(ids: np.ndarray, bounds: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Pieces of one shard as rows (document, start, length, sequence,
    offset); each id lies in exactly one piece."""
    lengths = np.diff(bounds)
    index = ShardIndex(ids, bounds)
    unused = lengths > 0
    longest = iter(np.argsort(-lengths, kind="stable").tolist())
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = offset = 0

    def place(doc: int, start: int) -> int:
        """Put what fits of a document into the window; return where the rest
        starts."""
        nonlocal sequence, offset
        length = min(window - offset, int(lengths[doc]) - start)
        pieces.append((doc, start, length, sequence, offset))
        offset += length
        if offset == window:
            sequence, offset = sequence + 1, 0
        return start + length

    def place_all(doc: int) -> None:
        unused[doc] = False
        at = 0
        while at < lengths[doc]:
            at = place(doc, at)

    anchor = None
    while True:
        if anchor is None:
            anchor = next((d for d in longest if unused[d]), None)
            if anchor is None:
                break
            place_all(anchor)
        seed, anchor = anchor, None
        for doc in index.neighbours(seed, unused) if offset else ():
            opened = sequence
            place_all(doc)
            if sequence != opened:  # its rest opened a sequence and now asks for neighbours
                anchor = doc
                break
    return np.array(pieces, np.int64).reshape(-1, 5)


def _encoded(docs: DataFrame, tokenizer: str, code_type: str) -> DataFrame:
    """Each document's subword ids as bytes, and their number."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, bounds in subword_encoder(tokenizer, KEPT_WORDS).parts(batches):
            ids = np.insert(ids, bounds[1:], END_ID).astype(code_type)
            ends = bounds + np.arange(len(bounds))
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends * ids.itemsize), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), data.cast(pa.binary()), pa.array(np.diff(ends))], ["doc_id", "codes", "tokens"])

    return docs.mapInArrow(encode, "doc_id long, codes binary, tokens long")


def _decoded(codes: pa.Array, code_type: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids and lengths of encoded documents, a bounded number at a time."""
    for part in slices(pa.RecordBatch.from_arrays([codes], ["codes"]), "codes"):
        lengths = pc.binary_length(part.column("codes")).to_numpy() // np.dtype(code_type).itemsize
        yield np.frombuffer(b"".join(part.column("codes").to_pylist()), code_type), lengths


def _found_in(encoded: DataFrame, code_type: str, vocabulary: int) -> np.ndarray:
    """How many documents hold each subword id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids, lengths in _decoded(batch.column("codes"), code_type):
                total += np.bincount(distinct_ids(ids, lengths)[0], minlength=vocabulary)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "docs"])

    table = encoded.select("codes").mapInArrow(count, "id long, docs long").groupBy("id").agg(F.sum("docs").alias("docs")).toArrow()
    found = np.zeros(vocabulary, np.int64)
    found[table["id"].to_numpy()] = table["docs"].to_numpy()
    return found


def heaviest_ids(ids: np.ndarray, lengths: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The two ids that weigh most in each document, best first; 0 where a
    document has no more ids with a weight. Repeats count less and less."""
    best = np.zeros((len(lengths), 2), np.int64)
    places = np.repeat(np.arange(len(lengths), dtype=np.uint64) << np.uint64(32), lengths) | ids
    if not len(places):
        return best
    found, times = np.unique(places, return_counts=True)  # by document, then id
    term, doc = (found & np.uint64(0xFFFFFFFF)).astype(np.int64), (found >> np.uint64(32)).astype(np.int64)
    scores = weight[term] * times / (times + SATURATION)
    starts = np.flatnonzero(np.diff(doc, prepend=-1))
    sizes = np.diff(np.append(starts, len(doc)))
    for nth in (0, 1):
        top = np.flatnonzero((scores == np.repeat(np.maximum.reduceat(scores, starts), sizes)) & (scores > 0))
        top = top[np.diff(doc[top], prepend=-1) > 0]  # of equals the smallest id
        best[doc[top], nth] = term[top]
        scores[top] = 0
    return best


def _parts(tokens: np.ndarray, most: int) -> np.ndarray:
    """Into how many parts each group is split: 1 if it fits."""
    return np.where(tokens > most, -(-2 * tokens // most), 1)


def with_shards(encoded: DataFrame, code_type: str, weight: np.ndarray, shard_tokens: int) -> DataFrame:
    """Add the number of each document's ``shard``; ``weight`` says how much
    each id counts.

    Documents with the same heaviest id stay together. If they are too many
    for a shard, the second id splits them, and if that leaves too many (such
    as copies of one text), a hash does. Small groups share a shard.
    """

    def summed(frame: DataFrame, key: Column, size: int) -> np.ndarray:
        table = frame.groupBy(key.alias("key")).agg(F.sum("tokens").alias("tokens")).toArrow()
        sums = np.zeros(size, np.int64)
        sums[table["key"].to_numpy()] = table["tokens"].to_numpy()
        return sums

    def heaviest_of(codes: pa.Array) -> np.ndarray:
        return np.concatenate([np.zeros((0, 2), np.int64), *(heaviest_ids(*part, weight) for part in _decoded(codes, code_type))])

    @arrow_udf("struct<first: long, second: long>")
    def heaviest(codes: pa.Array) -> pa.Array:
        best = heaviest_of(codes)
        return pa.StructArray.from_arrays([pa.array(best[:, 0]), pa.array(best[:, 1])], ["first", "second"])

    keyed = keep_table(encoded.select(heaviest("codes").alias("heaviest"), "tokens"), "heaviest-ids", group_bytes=16 << 20)
    tokens = summed(keyed, F.col("heaviest.first"), len(weight))
    parts = _parts(tokens, shard_tokens)
    start = np.cumsum(parts) - parts

    def group_of(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return start[first] + (mixed(second.astype(np.uint64)) % parts[first].astype(np.uint64)).astype(np.int64)

    @arrow_udf("long")
    def group(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(group_of(first.to_numpy(), second.to_numpy()))

    if parts.max(initial=1) > 1:
        tokens = summed(keyed, group("heaviest.first", "heaviest.second"), int(parts.sum()))
    split = _parts(tokens, shard_tokens)
    shards, number, room = np.zeros(len(tokens), np.int64), 0, shard_tokens
    for at in np.flatnonzero(tokens).tolist():
        if split[at] > 1 or tokens[at] > room:
            number, room = number + 1, shard_tokens
        shards[at] = number
        room -= int(tokens[at])
        if split[at] > 1:
            number, room = number + int(split[at]), shard_tokens

    # One function from ids to shard: each Python function in a row of several
    # would hold a worker of its own, with all its memory.
    @arrow_udf("long")
    def shard_of(codes: pa.Array, spread: pa.Array) -> pa.Array:
        at = group_of(*heaviest_of(codes).T)
        return pa.array(shards[at] + spread.to_numpy() % split[at])

    return encoded.withColumn("shard", shard_of("codes", F.xxhash64("doc_id", "codes")))


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pack documents into sequences of ``window`` ids. One row per piece:
    ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and ``ids``.

    The result does not depend on how the input is split into files. A null
    or empty text is its end id alone. Repeated rows are packed one by one.
    Other columns are not read.
    """
    docs = id_and_text(docs)
    vocabulary = SubwordEncoder(tokenizer).tokenizer.get_vocab_size()
    code_type = "<u2" if vocabulary <= 1 << 16 else "<u4"
    encoded = keep_table(_encoded(docs, tokenizer, code_type), "subword-ids", group_bytes=16 << 20)
    found_in = _found_in(encoded, code_type, vocabulary)
    weight = np.where(found_in > 1, rarity(found_in, int(found_in[END_ID])), 0)  # every document has the end

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subword_encoder.cache_clear()  # this worker may have encoded before; the index needs the room
        names: list[int | None] = []
        held: list[np.ndarray] = []
        current, next_id, total = None, 0, 0

        def packed() -> pa.RecordBatch:
            nonlocal next_id, total
            ids, bounds = np.concatenate(held), np.concatenate([[0], np.cumsum([len(h) for h in held])])
            doc, start, length, sequence, offset = pack_shard(ids, bounds, window).T
            first = bounds[doc] + start
            texts = [ids[a : a + n].astype("<u4") for a, n in zip(first.tolist(), length.tolist(), strict=True)]
            flat = pa.array(np.concatenate(texts).astype(np.int32))
            columns = {
                "doc_id": pa.array([names[d] for d in doc.tolist()], pa.int64()),
                "start": pa.array(start),
                "length": pa.array(length),
                "ids_crc32": pa.array([zlib.crc32(t.tobytes()) for t in texts], pa.int64()),
                "doc_tokens": pa.array(np.diff(bounds)[doc]),
                "sequence_id": pa.array(sequence + next_id),
                "offset": pa.array(offset),
                "ids": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]).astype(np.int32)), flat),
            }
            next_id += int(sequence.max()) + 1
            names.clear(), held.clear()
            total = 0
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for shard, name, codes in zip(*(batch.column(c).to_pylist() for c in ("shard", "doc_id", "codes")), strict=True):
                if names and (shard != current or total >= shard_tokens):
                    yield packed()
                if shard != current:
                    current, next_id = shard, shard << 32
                names.append(name)
                held.append(np.frombuffer(codes, code_type))
                total += len(held[-1])
        if names:
            yield packed()

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
    dealt = with_shards(encoded, code_type, weight, shard_tokens).select("shard", "doc_id", "codes").repartition("shard")
    return dealt.sortWithinPartitions("shard", "doc_id", "codes").mapInArrow(pack, schema)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(documents(spark, source_dir), tokenizer_path()).drop("ids")
