"""Predicting how long a departure will be in the air."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.dedup import distinct_flights
from tarmac.sources.tables import read_raw

TRAINING_SHARE = 0.8


def training_cutoff(flights: DataFrame, share: float = TRAINING_SHARE) -> int | None:
    """The least ``firstSeen`` that at least ``share`` of the flights do not
    exceed. Counts per hour find the hour, counts per second the second, so
    neither step orders more than a few thousand rows."""
    wanted = F.ceil(F.lit(share * 1000).cast("long") * F.col("total") / 1000)

    def first_reaching(counts: DataFrame, before: int) -> DataFrame:
        up_to = F.sum("n").over(Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)) + before
        return counts.withColumn("up_to", up_to).where(F.col("up_to") >= wanted).orderBy("at").limit(1)

    total = F.lit(flights.count())
    hours = flights.groupBy(F.floor(F.col("firstSeen") / 3600).alias("at")).agg(F.count(F.lit(1)).alias("n")).withColumn("total", total)
    hour = first_reaching(hours, 0).first()
    if hour is None:
        return None
    inside = flights.where(F.floor(F.col("firstSeen") / 3600) == hour["at"])
    seconds = inside.groupBy(F.col("firstSeen").alias("at")).agg(F.count(F.lit(1)).alias("n")).withColumn("total", total)
    return first_reaching(seconds, hour["up_to"] - hour["n"]).first()["at"]


def _pull(children: DataFrame) -> float:
    """How many flights the parent's mean is worth beside those of a group: the
    variance of flights within groups over that of the groups' own means. Both
    are estimated from sums; a group's mean strays from its parent by its own
    part and by chance."""
    within = F.sum("squares") / F.greatest(F.sum(F.col("n") - 1), F.lit(1))
    strays = F.avg((F.col("mean") - F.col("parent")) ** 2)
    chance = F.avg(1 / F.col("n"))
    inside, apart, by_chance = children.agg(within, strays, chance).first()
    if inside is None:
        return 0.0
    return inside / max(apart - inside * by_chance, inside / 100, 1e-9)


def group_means(training: DataFrame, levels: list[list[str]]) -> list[DataFrame]:
    """The expected ``duration`` of each group, level by level. Each level
    splits the groups of the one before, and a group with few flights leans on
    the group that it is a part of: (n * its mean + pull * parent) / (n + pull)."""
    overall = training.agg(F.avg("duration")).first()[0]
    parents, above = None, []
    found = []
    for keys in levels:
        groups = training.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), F.avg("duration").alias("mean"), (F.var_pop("duration") * F.count(F.lit(1))).alias("squares")
        )
        groups = groups.withColumn("parent", F.lit(overall)) if parents is None else groups.join(parents.withColumnRenamed("expected", "parent"), above)
        pull = _pull(groups)
        parents = groups.select(*keys, ((F.col("n") * F.col("mean") + pull * F.col("parent")) / (F.col("n") + pull)).alias("expected"))
        above = keys
        found.append(parents)
    return found


def flight_time_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """The duration of the latest fifth of departures, predicted at takeoff.

    The model is the mean duration per airport and, within it, per callsign.
    It learns only from flights that had landed by the cut-off, so nothing that
    happens to a flight after its takeoff changes its prediction. A callsign
    without past flights gets its airport's mean, a new airport that of all."""
    raw = read_raw(spark, source_dir, "bronze_departures")
    flights = distinct_flights(raw, ["callsign"]).select(
        "location", "icao24", "firstSeen", "lastSeen",
        F.coalesce(F.upper(F.trim("callsign")), F.lit("")).alias("callsign"),
        (F.col("lastSeen") - F.col("firstSeen")).alias("duration"),
    )
    cutoff = training_cutoff(flights)
    training = flights.where((F.col("firstSeen") <= F.lit(cutoff)) & (F.col("lastSeen") <= F.lit(cutoff)))
    overall = training.agg(F.avg("duration")).first()[0] or 0.0
    airports, callsigns = group_means(training, [["location"], ["location", "callsign"]])
    new = flights.where(F.col("firstSeen") > F.lit(cutoff))
    new = new.join(callsigns.withColumnRenamed("expected", "by_callsign"), ["location", "callsign"], "left").join(airports, "location", "left")
    return new.select(
        "location", "icao24", F.col("firstSeen").alias("first_seen"), F.col("duration").alias("actual"),
        F.coalesce("by_callsign", "expected", F.lit(overall)).alias("predicted"),
    )
