"""Near-duplicate documents: a similarity join on sets of word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.75. The join is exact and works on parity sketches:

1. Every shingle flips one position of a vector as wide as its hash. Linked
   sets have a bounded symmetric difference, so of the positions that one set
   has flipped, only some can be unflipped in the other. One more than that
   are taken from each set, those of rare shingles first: linked sets agree in
   one of them.
2. Sets meet only by size band. The closer two sizes are, the fewer positions
   may differ, so each position serves only the bands that it can still
   decide. Copies of one text that were changed too much to link have enough
   positions of their own, and do not meet by what they have in common.
3. Pairs that meet are compared by parity sketches, whose Hamming distance
   never exceeds the symmetric difference. Larger sets have wider sketches, so
   nearly all pairs that don't link end here; what is left is compared by the
   shingles of the texts.

Documents with equal sets are joined as one. Of the sets that meet in one
position, all are compared with a few first; only those that stay in different
components are compared again, until no such pair is left. Those that share
the most positions go first: they are what the others were copied from. So a
group of copies costs a few comparisons for each member.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.texts import SPACES, byte_table, documents, id_and_text, keep_table, mapped, mixed, slices, word_hashes, words_of
from tarmac.operators.graph import connected_components
from tarmac.sources.tables import bounded_broadcast

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

#: Size bands for each doubling of a set's size.
BANDS = 8
#: The least bits of a sketch; a large set has one to two for each shingle. That
#: tells nearly all pairs apart, and a sketch travels with every pair that meets.
SKETCH_BITS = 256

#: Slots in which shingles are counted to put rare ones first.
SLOTS = 1 << 19
SLOTS_PER_ROW = 1 << 11

#: Members of a block that are compared with all others in the first round, the
#: second, and each round after it.
PIVOTS = (2, 64, 2048)

#: Ids of texts to compare that may be sent to every task.
SENT_IDS = 1_000_000


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes. A text of
    fewer words has one shingle, its whole sequence; one without words none."""
    words, bounds = words_of(mapped(texts, byte_table(SPACES)))
    hashes = word_hashes(words)
    windows = hashes.copy()
    for ahead in range(1, SHINGLE_WORDS):
        windows[:-ahead] = mixed(windows[:-ahead]) + hashes[ahead:]
    windows = mixed(windows)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(windows[start : end - SHINGLE_WORDS + 1]))
        else:
            short = np.full(min(1, end - start), end - start, np.uint64)
            for h in hashes[start:end]:
                short = mixed(short) + h
            sets.append(mixed(short))
    return sets


def set_id(shingles: np.ndarray) -> int:
    """One number for a whole set, as a signed 64-bit integer."""
    both = np.array([np.bitwise_xor.reduce(shingles), shingles.sum(dtype=np.uint64), len(shingles)], np.uint64)
    return int(np.bitwise_xor.reduce(mixed(both + np.arange(3, dtype=np.uint64))).astype(np.int64))


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Each shingle flips one bit. The width is a power of two that grows with
    the set."""
    width = max(SKETCH_BITS, 1 << (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles % np.uint64(width)).astype(np.int64), minlength=width)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def sketch_distances(a: pa.Array, b: pa.Array) -> np.ndarray:
    """The Hamming distance of each pair of sketches. The wider one is folded
    to the width of the other, which gives the sketch that it would have had."""
    widths = np.stack([pc.binary_length(side).to_numpy() for side in (a, b)], axis=1)
    distances = np.zeros(len(a), np.int64)
    for pair in np.unique(widths, axis=0):
        rows = np.flatnonzero((widths == pair).all(axis=1))
        x, y = (np.frombuffer(b"".join(side.take(pa.array(rows)).to_pylist()), np.uint64).reshape(len(rows), -1) for side in (a, b))
        while x.shape[1] != y.shape[1]:
            x, y = sorted((x, y), key=lambda side: side.shape[1])
            y = y[:, : y.shape[1] // 2] ^ y[:, y.shape[1] // 2 :]
        distances[rows] = np.bitwise_count(x ^ y).sum(axis=1)
    return distances


def meeting_points(shingles: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions by which a set meets others, as keys, and for each the
    size of the largest set that may have to be met there.

    Sets of sizes n and m link if they share (n + m) * 75 / 175 shingles. If
    the first shared one is a set's i-th, no more than n - i + 1 are shared."""
    size = len(shingles)
    most = size - -(-SIMILAR_PERCENT * size // 100) + 1
    keys = mixed(shingles) >> np.uint64(4) | level[(shingles % np.uint64(SLOTS)).astype(np.int64)].astype(np.uint64) << np.uint64(60)
    keys = np.sort(np.partition(keys, most - 1)[:most])
    left = size - np.arange(most)
    return keys, np.minimum(100 * size // SIMILAR_PERCENT, (100 + SIMILAR_PERCENT) * left // SIMILAR_PERCENT - size)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, then the partition's counts of shingles."""
    names = ["doc_id", "n_shingles", "set", "sketch", "slots", "counts"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.binary()]
    counts = np.zeros(SLOTS, np.uint32)
    for whole in batches:
        for batch in slices(whole):
            sets = shingle_sets(batch.column("text"))
            counts += np.bincount((np.concatenate(sets) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS).astype(np.uint32)
            filled = [s if len(s) else None for s in sets]
            columns = [
                batch.column("doc_id"), [len(s) for s in sets], [None if s is None else set_id(s) for s in filled],
                [None if s is None else parity_sketch(s) for s in filled], [None] * len(sets), [None] * len(sets),
            ]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
    rows = [(i, part.tobytes()) for i, part in enumerate(counts.reshape(-1, SLOTS_PER_ROW)) if part.any()]
    columns = [*[[None] * len(rows)] * 4, [i for i, _ in rows], [c for _, c in rows]]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, counts in zip(batch.column("slots").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            sums[at] = sums.get(at, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["slots", "counts"])


def slot_levels(counts: DataFrame) -> np.ndarray:
    """How common the shingles of each slot are, from 0 to 15, by powers of two
    above a slot's mean. It decides the order of positions only, never a
    result."""
    total = np.zeros(SLOTS, np.int64)
    for row in counts.repartition("slots").mapInArrow(_summed, "slots int, counts binary").toLocalIterator():
        total[row.slots * SLOTS_PER_ROW : (row.slots + 1) * SLOTS_PER_ROW] = np.frombuffer(row.counts, np.int64)
    return np.clip(np.log2(np.maximum(total, 1) / (total.mean() + 10)), 0, 15).astype(np.uint8)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose texts are similar enough."""
    for whole in batches:
        for batch in slices(whole, "text_a"):
            sides = [shingle_sets(batch.column(f"text_{s}")) for s in "ab"]
            ids = [batch.column(s).to_pylist() for s in "ab"]
            keep = []
            for i, (x, y) in enumerate(zip(*sides, strict=True)):
                # A repeated doc_id may have brought another text.
                if len(x) and len(y) and set_id(x) == ids[0][i] and set_id(y) == ids[1][i]:
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    if 100 * both >= SIMILAR_PERCENT * (len(x) + len(y) - both):
                        keep.append(i)
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sketches differ no more than linked sets can."""
    for whole in batches:
        for batch in slices(whole, "sketch_a"):
            sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            near = sketch_distances(batch.column("sketch_a"), batch.column("sketch_b")) <= (100 - SIMILAR_PERCENT) * sizes // (100 + SIMILAR_PERCENT)
            yield batch.select(["a", "b"]).filter(pa.array(near))


def verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids that link."""
    side = lambda s: sets.select(F.col("set").alias(s), F.col("sketch").alias(f"sketch_{s}"), F.col("n_shingles").alias(f"size_{s}"))
    close = keep_table(pairs.distinct().join(side("a"), "a").join(side("b"), "b").mapInArrow(_close, "a long, b long"), "close-pairs")
    needed = keep_table(
        close.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(sets.select("set", F.col("doc_id").alias("of")), "set"), "close-ids"
    )
    needed = bounded_broadcast(needed, SENT_IDS)
    texts = keep_table(docs.join(needed, F.col("doc_id").eqNullSafe(F.col("of"))).select("set", "text"), "close-texts")
    text = lambda s: texts.select(F.col("set").alias(s), F.col("text").alias(f"text_{s}"))
    return close.join(text("a"), "a").join(text("b"), "b").mapInArrow(_linked, "a long, b long").distinct()


def with_components(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``,
    the least ``doc_id`` that links lead to.

    A null text counts as empty; a document without words links with nothing.
    Null ids are kept and never name a component that has another id.
    Repeated rows stay repeated. Other columns are not read.
    """
    docs = id_and_text(docs)
    digests = keep_table(
        docs.mapInArrow(_digests, "doc_id long, n_shingles long, set long, sketch binary, slots int, counts binary"), "shingle-digests"
    )
    rows = digests.where("slots is null").drop("slots", "counts")
    sets = keep_table(
        rows.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("doc_id"), *[F.any_value(c).alias(c) for c in ("n_shingles", "sketch")]),
        "distinct-sets",
    )
    levels = docs.sparkSession.sparkContext.broadcast(slot_levels(digests.where("slots is not null").select("slots", "counts")))

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for whole in batches:
            for batch in slices(whole):
                keys, reach, ids, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [], []
                for shingles in shingle_sets(batch.column("text")):
                    if len(shingles) and (own := set_id(shingles)) not in seen:
                        seen.add(own)
                        key, largest = meeting_points(shingles, levels.value)
                        keys.append(key)
                        reach.append(largest)
                        ids.append(own)
                        sizes.append(len(shingles))
                times = [len(k) for k in keys[1:]]
                columns = [
                    np.concatenate(keys).view(np.int64), np.repeat(np.array(ids, np.int64), times),
                    np.repeat(np.array(sizes, np.int32), times), np.concatenate(reach).astype(np.int32),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "set", "size", "reach"])

    same_key = Window.partitionBy("key")
    met = docs.mapInArrow(points, "key long, set long, size int, reach int").withColumns(
        {"first": F.min("set").over(same_key), "last": F.max("set").over(same_key)}
    )
    band = lambda size: F.floor(F.log2(size) * BANDS).cast("int")
    bands = F.sequence(band(F.ceil(F.col("size") * SIMILAR_PERCENT / 100)), band(F.col("reach")))
    members = met.where("first != last").select("key", "set", "size", "reach").distinct()
    # A block is a position and the two bands that meet there. One without two
    # sets to compare ends here, where its position's rows already are.
    own = band(F.col("size"))
    members = members.withColumn("band", F.explode(bands)).select(
        "*", F.signum(F.col("band") - own).cast("int").alias("side"), F.least("band", own).alias("low"), F.greatest("band", own).alias("high")
    )
    same_block = Window.partitionBy("key", "low", "high")
    members = members.select("*", *[f(c).over(same_block).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("set", "side")])
    members = members.where("min_set != max_set and min_side = -max_side").select(
        F.xxhash64("key", "low", "high").alias("key"), "set", "size", "reach", "side"
    )
    members = keep_table(members, "block-members")
    members = members.join(members.groupBy("set").agg(F.count(F.lit(1)).alias("shared")), "set")
    most_shared_first = Window.partitionBy("key").orderBy(F.desc("shared"), "size", "set")
    labels, links = sets.select("set", F.col("set").alias("label")), None
    for pivots in chain(PIVOTS, repeat(PIVOTS[-1])):
        # Members of a block that are in different components still have to
        # meet: those of one band with each other, else one band with the other.
        placed = members.join(labels, "set")
        apart = placed.groupBy("key").agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("label", "side")])
        apart = apart.where("min_label != max_label and min_side = -max_side").select("key")
        ranked = keep_table(placed.join(apart, "key").withColumn("rank", F.row_number().over(most_shared_first)), "open-members")
        if ranked.isEmpty():
            break
        chosen = ranked.where(F.col("rank") <= pivots).select("key", *[F.col(c).alias(f"{c}_a") for c in ("set", "size", "reach", "side", "label", "rank")])
        pairs = ranked.join(chosen, "key").where(
            "rank > rank_a and label != label_a and side = -side_a and size <= reach_a and size_a <= reach"
        )
        found = keep_table(verified(pairs.select(F.col("set_a").alias("a"), F.col("set").alias("b")), sets, docs), "links")
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            labels = connected_components(links.toDF("u", "v"), sets.select(F.col("set").alias("node")))
            labels = keep_table(labels.withColumnRenamed("node", "set"), "labels")
        members = ranked.where(F.col("rank") > pivots).select("key", "set", "size", "reach", "side", "shared")
    labelled = sets.select("set", "doc_id").join(labels, "set")
    least = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    components = labelled.join(least, "label").select("set", "component_id")
    return rows.join(components, "set", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return with_components(documents(spark, source_dir))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Drop all near-duplicates but the one with the least ``doc_id``.

    Documents without words and rows without an id that link with nothing
    stay. Rows that share an id stay or go together, once for each text.
    """
    found = with_components(docs).groupBy(F.col("doc_id").alias("of"))
    found = keep_table(
        found.agg(F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("first"), F.count(F.lit(1)).alias("times")), "group-firsts"
    )
    same = F.col("doc_id").eqNullSafe(F.col("of"))
    kept = docs.join(bounded_broadcast(found.where("not first").select("of"), SENT_IDS), same, "left_anti")
    repeated = found.where("first and times > 1").select("of")
    if repeated.isEmpty():
        return kept
    repeated = bounded_broadcast(repeated, SENT_IDS)
    return kept.join(repeated, same, "left_anti").unionByName(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
