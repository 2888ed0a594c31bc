"""A training mixture whose sources come and go over the run.

Every source has a schedule: its weight in each of a few equal phases of
training. The area under a schedule is the source's share of the mixture. Its
running integral says how many of the source's words are wanted up to each
moment; inverted, it gives every document the moment at which its first word is
wanted. Documents sorted by these positions are the curriculum.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.texts import documents, keep_table

#: Weights by phase of training, dealt to the sources in their order, over and
#: over. Their means are 5, 2 and 1: the first kind fades out, the second stays
#: even, the third is kept for the end.
SCHEDULES = ((6.0, 6.0, 5.0, 3.0), (2.0, 2.0, 2.0, 2.0), (0.25, 0.5, 1.0, 2.25))

#: A source's documents are summed up in 4,096 ranges of their order, so no task
#: has to walk through a whole source.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    marks = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), "[^ \\t-\\r]+[ \\t-\\r]*+", "x")
    return F.length(F.regexp_replace(marks, "^[ \\t-\\r]+", "")).cast("long")


def source_targets(sizes: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The words that the mixture wants of each source.

    ``sizes`` has one row per ``source`` with its ``source_size``. Schedules go
    to the sources by code point, null last. Together the sources give
    ``share`` times all words, by weight; none gives more than ``most`` times
    its own, and what it can't give is shared by the others in the same way.

    With the sources sorted by how soon they run dry, let the first k be dry:
    the rest then gets (wanted - their words) / (weight of the rest) for each
    unit of weight. The greatest such level over all k is the one that holds.
    """
    everything = Window.partitionBy()
    by_limit = Window.orderBy("limit", F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(sum(s) / len(s)) for s in schedules])
    shares = F.array(*[F.array(*[F.lit(sum(s[:i]) / sum(s)) for i in range(len(s) + 1)]) for s in schedules])
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.withColumn("kind", F.pmod(rank, F.lit(len(schedules))) + 1)
    ranked = ranked.withColumn("weight", F.element_at(weights, F.col("kind"))).withColumn("demand", F.element_at(shares, F.col("kind")))
    ranked = ranked.withColumn("limit", most * F.col("source_size") / F.col("weight"))
    dry = F.coalesce(F.sum(most * F.col("source_size")).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - dry) / left
    filled = ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("level") * F.col("weight"), most * F.col("source_size"))
    return filled.select("source", "source_size", target.alias("target"), "demand")


def _moment(part: Column, demand: Column) -> Column:
    """When, from 0 to 1, a source has given ``part`` of its words: the inverse
    of its demand, which is linear within a phase."""
    phase = F.greatest(F.least(F.size(F.filter(demand, lambda d: d <= part)), F.size(demand) - 1), F.lit(1))
    before, after = F.element_at(demand, phase), F.element_at(demand, phase + 1)
    return (phase - 1 + (part - before) / (after - before)) / (F.size(demand) - 1)


def mix_documents(docs: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Every document with its place in the mixture, in training order.

    Reads ``doc_id``, ``source`` and ``text``; other columns are not returned.
    A source is taken in an order set by a hash of the ids, over and over until
    its target is met; the last document is cut there, so a source gives its
    target to the word. ``uses`` lists, for each pass that takes words of the
    document, the ``moment`` (0 to 1) and the number of ``words``; ``taken`` is
    their sum and ``position`` the first moment.

    A null text has no words, and a document without words is never taken; such
    rows and those beyond their source's target stand at the end, with a null
    position. A null source is a source of its own. Repeated rows count as
    often as they stand in the table. All schedule weights must be above zero.
    """
    order = F.xxhash64("doc_id")
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"))
    sized = keep_table(sized.withColumn("order", order).withColumn("range", F.shiftright("order", 64 - RANGE_BITS)), "sizes")

    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), schedules, share, most)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    r, t = ranges.alias("r"), targets.alias("t")
    ranges = r.join(t, F.col("r.source").eqNullSafe(F.col("t.source"))).select("r.source", "range", "range_start", "source_size", "target", "demand")

    r, s = ranges.alias("r"), sized.alias("s")
    same = F.col("s.source").eqNullSafe(F.col("r.source")) & (F.col("s.range") == F.col("r.range"))
    placed = s.join(r, same).select("s.*", "range_start", "source_size", "target", "demand")
    before = Window.partitionBy("source", "range").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("range_start") + F.coalesce(F.sum("size").over(before), F.lit(0))
    placed = placed.withColumn("start", start).withColumn("wanted", F.round("target").cast("long"))

    def use(number: Column) -> Column:
        at = F.col("start") + number * F.col("source_size")
        words = F.greatest(F.least(F.col("size"), F.col("wanted") - at), F.lit(0))
        moment = F.when(words > 0, _moment(at / F.col("wanted"), F.col("demand")))
        return F.struct(moment.alias("moment"), words.alias("words"))

    passes = F.array(*[F.lit(i).cast("long") for i in range(math.ceil(most))])
    placed = placed.withColumn("uses", F.filter(F.transform(passes, use), lambda u: u["words"] > 0))
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda total, u: total + u["words"])
    mixed = placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), F.get("uses", F.lit(0))["moment"].alias("position"), "uses", "order")
    return mixed.orderBy(F.col("position").asc_nulls_last(), "order", "doc_id").drop("order")


def document_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the training mixture takes, and when."""
    return mix_documents(documents(spark, source_dir)).select("doc_id", "size", "source_size", "target", "taken", "position", "source")
