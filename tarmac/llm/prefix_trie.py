"""The trie of conversation prefixes: what conversations have in common, turn by
turn, and how much text is saved by keeping each shared prefix once.

Every turn becomes a 128-bit id. Conversations are cut into blocks of a few
turns, so that neither a long one nor a popular one has to fit in a task, and
sorted by their ids into range shards. In a shard the ids are the rows of a
padded matrix. A node of the trie is a run of rows that agree up to a column:
it starts where this column or one before it changes, and its figures are sums
over the run. Runs that a shard's edge cuts are put together at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.texts import keep_table

#: Turns in one row of a matrix, and rows in one shard (about).
BLOCK_TURNS, SHARD_ROWS = 16, 20_000

#: What sorts the rows: the blocks that go on after equal ids come last.
SORTED_BY = ["block", "before_high", "before_low", "ids", "more", "conv_id"]
NO_ID = np.iinfo(np.int64).min


def _blocks(turns: DataFrame, conversations: DataFrame, block_turns: int) -> DataFrame:
    """Every conversation in blocks, with a start mark as its turn number 0.

    Ids hold the position, so the exclusive or of the ids before a block
    (``before_high``, ``before_low``) tells which turns these were.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashes = F.xxhash64(role, text).alias("high"), F.xxhash64(text, role).alias("low")
    own = turns.select(F.col("conv_id").cast("long"), F.lit(True).alias("real"), "turn", role.alias("role"), *hashes, F.octet_length(text).cast("long").alias("size"))
    ids = conversations.select(F.col("conv_id").cast("long")).union(own.select("conv_id")).distinct()
    starts = ids.select("conv_id", F.lit(False).alias("real"), *[F.lit(None).cast(own.schema[c].dataType).alias(c) for c in ("turn", "role", "high", "low", "size")])
    rows = starts.union(own).where(F.col("conv_id").isNotNull())

    in_order = Window.partitionBy("conv_id").orderBy("real", F.col("turn").asc_nulls_first(), "role", "high", "low")
    at = rows.withColumn("at", F.row_number().over(in_order) - 1)
    turn = F.struct("at", F.xxhash64("at", "high").alias("high"), F.xxhash64("low", "at").alias("low"), F.coalesce("size", F.lit(0)).alias("size"))
    blocks = at.groupBy("conv_id", F.floor(F.col("at") / block_turns).alias("block")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    mixed = lambda part: F.aggregate("turns", F.lit(0).cast("long"), lambda x, t: x.bitwiseXOR(t[part]))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(
        "conv_id",
        "block",
        *[F.coalesce(F.bit_xor(mixed(part)).over(earlier), F.lit(0)).alias(f"before_{part}") for part in ("high", "low")],
        F.flatten(F.transform("turns", lambda t: F.array(t["high"], t["low"]))).alias("ids"),
        F.lead("block").over(Window.partitionBy("conv_id").orderBy("block")).isNotNull().alias("more"),
        F.col("turns.size").alias("sizes"),
    )


def _shards(blocks: DataFrame, shard_rows: int) -> DataFrame:
    """The blocks dealt to shards by range. Each shard also gets the last row
    of the shard before it and the first of the one after it, as ``guard``."""
    shards = max(1, -(-blocks.count() // shard_rows))
    dealt = keep_table(blocks.repartitionByRange(shards, *SORTED_BY).withColumn("shard", F.spark_partition_id()), "trie-shards")
    row = F.struct(*SORTED_BY, "sizes")
    edges = dealt.groupBy("shard").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    by_shard = Window.orderBy("shard")  # one row a shard
    edges = edges.select(F.lag("shard").over(by_shard).alias("before"), F.lead("shard").over(by_shard).alias("after"), "first", "last")
    guards = edges.select(F.inline(F.array(F.struct(F.col("before").alias("shard"), F.col("first").alias("row")), F.struct(F.col("after").alias("shard"), F.col("last").alias("row")))))
    guards = guards.where("shard is not null").select("row.*", "shard", F.lit(True).alias("guard"))
    return dealt.withColumn("guard", F.lit(False)).unionByName(guards)


def id_matrix(part: pd.DataFrame, block_turns: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the rows, two columns a turn, padded at the end; and the
    number of turns in each row."""
    lengths = part.ids.str.len().to_numpy(np.int64) // 2
    matrix = np.full((len(part), 2 * block_turns), NO_ID)
    matrix[np.arange(2 * block_turns) < 2 * lengths[:, None]] = np.concatenate(part.ids.to_list())
    return matrix, lengths


ROW = "conv_id long, block long, before_high long, before_low long, ids array<long>, more boolean, sizes array<long>, shard int"
MARKS = "rank long, shared long, shared_after long, begins long, saved long, leaf long"


def _mark_rows(block_turns: int):
    def mark(part: pd.DataFrame) -> pd.DataFrame:
        """Sort a shard, and find how many turns each row shares with the one
        before it and the one after it."""
        matrix, lengths = id_matrix(part, block_turns)
        keys = [part[c].to_numpy() for c in ("block", "before_high", "before_low")]
        order = np.lexsort([part.conv_id.to_numpy(), part.more.to_numpy(), *matrix.T[::-1], *keys[::-1]])
        part, matrix, lengths = part.iloc[order], matrix[order], lengths[order]
        other = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
        turn_differs = (matrix[1:] != matrix[:-1]).reshape(-1, block_turns, 2).any(axis=2)
        changed = np.logical_or.accumulate(turn_differs | other[:, None], axis=1)
        between = np.minimum((~changed).sum(axis=1), np.minimum(lengths[1:], lengths[:-1]))
        shared, after = np.concatenate([[0], between]), np.concatenate([between, [0]])

        sizes = np.zeros((len(part), block_turns), np.int64)
        sizes[np.arange(block_turns) < lengths[:, None]] = np.concatenate(part.sizes.to_list())
        repeated = np.where(np.arange(block_turns) < shared[:, None], sizes, 0)
        marks = {
            "rank": np.arange(len(part)), "shared": shared, "shared_after": after, "begins": shared == 0,
            "saved": repeated.sum(axis=1), "leaf": ~part.more.to_numpy(bool) & (after < lengths),
        }
        return part.assign(**{name: values.astype(np.int64) for name, values in marks.items()})[~part.guard.to_numpy(bool)].drop(columns="guard")

    return mark


KEY = ["depth", "high", "low"]
FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = (
    "depth long, high long, low long, parent_high long, parent_low long, shard int, cut boolean, conv_id long, parent_conv_id string, "
    + ", ".join(f"{c} long" for c in FIGURES) + ", ends string"
)


def _nodes(block_turns: int):
    def nodes(part: pd.DataFrame) -> pd.DataFrame:
        """The nodes of a marked shard, level by level. A node that an edge of
        the shard cuts has the ids that end in it, any other their hash."""
        part = part.sort_values("rank")
        matrix, lengths = id_matrix(part, block_turns)
        column = lambda name: part[name].to_numpy(np.int64)
        shared, ids, final = column("shared"), column("conv_id"), ~part.more.to_numpy(bool)
        prefixes = np.concatenate([part[["before_high", "before_low"]].to_numpy(np.int64), matrix], axis=1).reshape(len(part), -1, 2)
        prefixes = np.bitwise_xor.accumulate(prefixes, axis=1)
        sizes = np.zeros((len(part), block_turns), np.int64)
        sizes[np.arange(block_turns) < lengths[:, None]] = np.concatenate(part.sizes.to_list())
        sizes[np.arange(block_turns) >= shared[:, None]] = 0
        saved = sizes[:, ::-1].cumsum(axis=1)[:, ::-1] + column("saved_later")[:, None]

        levels, above = [], None
        for at in range(int(lengths.max())):
            begins = shared <= at
            firsts = np.flatnonzero(begins | (np.arange(len(part)) == 0))
            children = (shared <= at + 1) & (lengths > at + 1) if at + 1 < block_turns else column("begins_next")
            total = lambda values: np.add.reduceat(values.astype(np.int64), firsts)
            cut = np.zeros(len(firsts), bool)
            cut[0] |= not begins[0]
            cut[-1] |= column("shared_after")[-1] > at
            smallest = np.minimum.reduceat(ids, firsts)
            ending = final & (lengths == at + 1)
            first_end, n_ends = firsts, total(ending)  # the shortest rows come first
            ends = [",".join(map(str, ids[a : a + n].tolist())) for a, n in zip(first_end, n_ends)]
            level = pd.DataFrame({
                "depth": column("block")[firsts] * block_turns + at,
                "high": prefixes[firsts, at + 1, 0], "low": prefixes[firsts, at + 1, 1],
                "parent_high": prefixes[firsts, at, 0], "parent_low": prefixes[firsts, at, 1],
                "shard": part.shard.to_numpy()[firsts], "cut": cut, "conv_id": smallest,
                "parent_conv_id": None if above is None else above[firsts],
                "n_convs": np.diff(np.append(firsts, len(part))), "n_children": total(children),
                "n_leaves": total(column("leaves")), "saved_tokens": total(saved[:, at]),
                "ends": [e if c else hashlib.sha256(e.encode()).hexdigest() for e, c in zip(ends, cut)],
            })
            levels.append(level[lengths[firsts] > at])
            known = np.where(cut, None, smallest.astype(str).astype(object))
            above = np.repeat(known, level.n_convs)
        return pd.concat(levels)

    return nodes


def join_cut_nodes(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Put together the pieces of cut nodes, which come node by node and, within
    a node, in the order of their shards."""
    key, node, digest, empty = None, None, None, True

    def closed() -> list[tuple]:
        return [(*node, digest.hexdigest())] if node else []

    for part in parts:
        done = []
        for row in part.itertuples(index=False):
            if row[:3] != key:
                done += closed()
                key, node, digest, empty = row[:3], None, hashlib.sha256(), True
            figures = [getattr(row, c) for c in FIGURES]
            if node:
                figures = [a + b for a, b in zip(node[6:], figures)]
            node = (*row[:5], min(row.conv_id, node[5]) if node else row.conv_id, *figures)
            if row.ends:
                digest.update(row.ends.encode() if empty else b"," + row.ends.encode())
                empty = False
        yield pd.DataFrame(done, columns=JOINED)
    yield pd.DataFrame(closed(), columns=JOINED)


JOINED = [*KEY, "parent_high", "parent_low", "conv_id", *FIGURES, "ends_sha256"]


def conversation_trie(turns: DataFrame, conversations: DataFrame, block_turns: int = BLOCK_TURNS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each distinct sequence of first turns.

    Reads ``conv_id``, ``turn``, ``role`` and ``text`` of ``turns`` and the ids
    of ``conversations``, which may have some without turns; other columns are
    not read. The empty sequence is the root, at ``depth`` 0. A node is named by
    its depth and the smallest ``conv_id`` that starts with it. ``n_convs``
    conversations start with it; ``n_leaves`` nodes below it, or it alone, have
    no children; ``saved_tokens`` is the number of UTF-8 bytes that the nodes
    below it and itself save by holding their last text once; ``ends_sha256`` is
    a hash of the ids of the conversations that end there, in ascending order.

    A null role or text is an empty one. Null turn numbers come first; turns
    with equal numbers stand by role and a hash of the text. Rows without a
    ``conv_id`` belong to no conversation. Without conversations there is no
    node.
    """
    blocks = keep_table(_blocks(turns, conversations, block_turns), "trie-blocks")
    marked = _shards(blocks, shard_rows).groupBy("shard").applyInPandas(_mark_rows(block_turns), f"{ROW}, {MARKS}")
    backwards = Window.partitionBy("conv_id").orderBy(F.desc("block"))
    later = F.sum("saved").over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    marked = marked.withColumns({
        "saved_later": F.coalesce(later, F.lit(0)),
        "begins_next": F.coalesce(F.lag("begins").over(backwards), F.lit(0)),
        "leaves": F.sum("leaf").over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })
    pieces = keep_table(marked.groupBy("shard").applyInPandas(_nodes(block_turns), NODE), "trie-nodes")

    result = [*KEY, "parent_high", "parent_low", "conv_id", "parent_conv_id", *FIGURES, "ends_sha256"]
    whole = pieces.where("not cut").withColumn("parent_conv_id", F.col("parent_conv_id").cast("long")).withColumnRenamed("ends", "ends_sha256")
    cut = pieces.where("cut").select(*KEY, "parent_high", "parent_low", "conv_id", *FIGURES, "ends", "shard")
    types = ", ".join(f"{c} long" for c in JOINED[:-1])
    joined = cut.repartition(*KEY).sortWithinPartitions(*KEY, "shard").mapInPandas(join_cut_nodes, f"{types}, ends_sha256 string")
    joined = keep_table(joined.withColumn("parent_conv_id", F.lit(None).cast("long")), "trie-cut-nodes")
    nodes = whole.select(result).union(joined.select(result))

    # Parents are missing where they were cut or stand in the block before.
    last = (F.col("depth") + 1) % block_turns == 0
    parents = joined.select(*KEY, "conv_id").union(whole.where(last).select(*KEY, "conv_id"))
    parents = parents.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent"))
    orphans = nodes.where(F.col("parent_conv_id").isNull()).join(parents, ["depth", "parent_high", "parent_low"], "left")
    orphans = orphans.withColumn("parent_conv_id", F.col("parent"))
    columns = ["conv_id", "depth", "parent_conv_id", *FIGURES, "ends_sha256"]
    return nodes.where(F.col("parent_conv_id").isNotNull()).select(columns).union(orphans.select(columns))
