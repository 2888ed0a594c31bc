"""Releases: all gold tables and both reports move together.

A gold table is kept in groups by a hash of its key, each group in a folder of
its own. A load writes new folders for the groups it touches; the others stay
where they are. A release is one record that names the folders of all four
tables. Writing this record is the only switch, so a reader gets the tables of
one release, never a mix, a run that fails leaves the last release in force, and
every earlier release stays readable.

A replay of many refreshes merges them all in one pass. Its folders hold each key
once for every run that brought it, with the runs between which that row was in
force, so all releases of the replay share them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import schemas as S
from tarmac.operators.upsert import upsert
from tarmac.plans.gold import GOLD_SPECS, GoldSpec, gold_source
from tarmac.plans.lake import Lake
from tarmac.plans.loads import RAW_TABLE
from tarmac.plans.reports import publish_reports
from tarmac.plans.silver import CLEANERS, FAMILIES, FLIGHT_KEY, gather_flights
from tarmac.schemas import ddl
from tarmac.session import version_name
from tarmac.sources.catalog import create_namespace, latest_version, publish_view, table_location
from tarmac.sources.tables import read_raw

#: Groups of a gold table. More groups mean smaller rewrites and more files.
KEY_GROUPS = 16

#: The runs from which and until which a row is in force; a folder of a single run
#: lacks these columns.
IN_FORCE = [T.StructField("_since", S.DATE), T.StructField("_until", S.DATE)]

PARTS = T.ArrayType(S.struct(("part", S.INT), ("path", S.STR), ("n_rows", S.LONG), ("run", S.DATE)))
RELEASE = S.struct(
    ("run_date", S.DATE), ("gold_table", S.STR), ("inserted", S.LONG), ("changed", S.LONG), ("unchanged", S.LONG), ("n_rows", S.LONG), ("parts", PARTS)
)


@dataclass(frozen=True)
class TableState:
    """A gold table in a release: its folder and number of rows by group, the run
    as of which a folder of several runs is read, and what the run that made the
    release did to it."""

    folders: dict[int, str] = field(default_factory=dict)
    rows: dict[int, int] = field(default_factory=dict)
    inserted: int = 0
    changed: int = 0
    unchanged: int = 0
    runs: dict[int, date] = field(default_factory=dict)


def key_group(keys: Sequence[str], groups: int = KEY_GROUPS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("int")


def read_group(spark: SparkSession, spec: GoldSpec, state: TableState, group: int) -> DataFrame:
    """The rows that a group of a table has in a release."""
    rows = spark.read.schema(T.StructType(spec.schema.fields + IN_FORCE)).parquet(state.folders[group])
    if group in state.runs:
        run = F.lit(state.runs[group])
        rows = rows.where((F.col("_since") <= run) & (F.col("_until").isNull() | (F.col("_until") > run)))
    return rows.drop("_since", "_until")


def load_groups(
    lake: Lake, spec: GoldSpec, state: TableState, source: DataFrame, now: datetime, groups: int = KEY_GROUPS
) -> TableState:
    """Upsert ``source`` (gold columns, one row per key) into a table and return
    its new state. Only groups with a key in ``source`` are read and written."""
    spark = lake.spark
    keyed = source.withColumn("_group", key_group(spec.keys, groups)).persist()
    try:
        per_group = {r["_group"]: r["count"] for r in keyed.groupBy("_group").count().collect()}
        if not per_group:
            return replace(state, inserted=0, changed=0, unchanged=0)
        schema = T.StructType(spec.schema.fields + [T.StructField("_group", S.INT)])
        stored = [read_group(spark, spec, state, g).withColumn("_group", F.lit(g)) for g in per_group if g in state.folders]
        current = spark.createDataFrame([], schema)
        for part in stored:
            current = current.unionByName(part)
        merged = upsert(current, keyed, [*spec.keys, "_group"], spec.update_cols, spec.insert_only, now=now, check_unique=False)
        counts = Observation()
        stamped = F.count_if(F.col("LastModifiedDate") == F.lit(now))
        sizes = [F.count_if(F.col("_group") == g).alias(f"rows_{g}") for g in per_group]
        folder = f"{lake.gold_root(spec.table)}/{version_name()}"
        merged.observe(counts, stamped.alias("stamped"), *sizes).repartition("_group").write.partitionBy("_group").parquet(folder)
    finally:
        keyed.unpersist()
    rows = {g: counts.get[f"rows_{g}"] for g in per_group}
    inserted = sum(rows[g] - state.rows.get(g, 0) for g in rows)
    changed = counts.get["stamped"] - inserted
    return TableState(
        state.folders | {g: f"{folder}/_group={g}" for g in rows}, state.rows | rows,
        inserted, changed, sum(per_group.values()) - inserted - changed,
        {g: run for g, run in state.runs.items() if g not in rows},
    )


def run_batches(feed: str, landed: DataFrame) -> DataFrame:
    """The cleaned batches of many runs: gold columns, ``_run`` and the key's
    ``_group``, with one row per key and run. ``landed`` has raw rows and ``_run``."""
    cleaner, _ = CLEANERS[feed]
    if feed in FAMILIES["flights"]:
        per = ["_group", "_run"]
        gathered = gather_flights(landed, ["_run"]).withColumn("_group", key_group(FLIGHT_KEY))
        return gold_source(feed, cleaner(gathered, per), per=per)
    return gold_source(feed, cleaner(landed, ["_run"]), per=["_run"]).withColumn("_group", key_group(GOLD_SPECS[feed].keys))


def merge_runs(spec: GoldSpec, source: DataFrame) -> DataFrame:
    """Every row of ``source`` as it stands in gold after its run, with the runs
    between which it is in force and what its run did to it (``_effect``).

    Rows are sorted by group first, which is also the order they are written in."""
    key = Window.partitionBy("_group", *spec.keys).orderBy("_run")
    typed = source.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields[:-1]], "_run", "_group")
    before = F.lag(F.struct(*spec.update_cols)).over(key)
    effect = F.when(F.row_number().over(key) == 1, "inserted").when(before.eqNullSafe(F.struct(*spec.update_cols)), "unchanged").otherwise("changed")
    stamp = F.max(F.when(F.col("_effect") != "unchanged", F.date_add("_run", 1).cast("timestamp"))).over(key)
    return typed.withColumn("_effect", effect).select(
        *[F.first(c).over(key).alias(c) if c in spec.insert_only else c for c in typed.columns if c not in ("_run", "_group")], stamp.alias(spec.schema.fieldNames()[-1]),
        F.col("_run").alias("_since"), F.lead("_run").over(key).alias("_until"), "_effect", "_group",
    )


def load_runs(lake: Lake, spec: GoldSpec, source: DataFrame, runs: Sequence[date]) -> list[TableState]:
    """Upsert the batches of many runs into an empty table, and return its state
    after each run."""
    folder = f"{lake.gold_root(spec.table)}/{version_name()}"
    merge_runs(spec, source).write.partitionBy("_group").parquet(folder)
    written = lake.spark.read.schema(T.StructType([IN_FORCE[0], T.StructField("_effect", S.STR), T.StructField("_group", S.INT)])).parquet(folder)
    counts = defaultdict(Counter)
    for r in written.groupBy("_since", "_effect", "_group").count().collect():
        counts[r["_since"]][r["_effect"], r["_group"]] = r["count"]
    states, rows = [], Counter()
    for run in runs:
        effects = Counter()
        for (effect, group), n in counts[run].items():
            effects[effect] += n
            if effect == "inserted":
                rows[group] += n
        states.append(TableState({g: f"{folder}/_group={g}" for g in rows}, dict(rows), **effects, runs=dict.fromkeys(rows, run)))
    return states


def publish_release(lake: Lake, run_date: date, tables: dict[str, TableState], name: str | None = None) -> str:
    """Make these states of all gold tables the current release."""
    rows = [
        (run_date, table, t.inserted, t.changed, t.unchanged, sum(t.rows.values()), [(g, t.folders[g], t.rows[g], t.runs.get(g)) for g in sorted(t.folders)])
        for table, t in tables.items()
    ]
    path = f"{lake.path('releases')}/{name or version_name()}"
    lake.spark.createDataFrame(rows, RELEASE).coalesce(1).write.parquet(path)
    return path


def publish_tables(lake: Lake, run_date: date) -> str:
    """Make the gold tables, as the catalog has them now, the current release:
    each one as a single group."""
    tables = {}
    for name, spec in GOLD_SPECS.items():
        path = table_location(lake.spark, lake.gold_table(name))
        tables[name] = TableState({0: path}, {0: lake.spark.read.schema(spec.schema).parquet(path).count()})
    return publish_release(lake, run_date, tables)


def read_release(lake: Lake, release: str | None = None) -> dict[str, TableState]:
    """The gold tables of a release, by default the current one; all empty if
    there is none."""
    release = release or latest_version(lake.spark, lake.path("releases"))
    tables = {name: TableState() for name in GOLD_SPECS}
    if release:
        for r in lake.spark.read.schema(RELEASE).parquet(release).collect():
            tables[r.gold_table] = TableState(
                {p.part: p.path for p in r.parts}, {p.part: p.n_rows for p in r.parts}, r.inserted, r.changed, r.unchanged,
                {p.part: p.run for p in r.parts if p.run},
            )
    return tables


def open_release(lake: Lake, release: str | None = None) -> str:
    """Register the tables and reports of a release in a catalog namespace of
    their own and return its name. What is read there stays the same, whatever
    is published later."""
    spark = lake.spark
    release = release or latest_version(spark, lake.path("releases"))
    if release is None:
        raise LookupError(f"{lake.root} has no release")
    database = f"{lake.database}_{release.rsplit('/', 1)[1].replace('-', '_').lower()}"
    create_namespace(spark, database)
    for name, state in read_release(lake, release).items():
        table = f"{database}.{name}"
        if spark.catalog.tableExists(table):
            continue
        schema = GOLD_SPECS[name].schema
        columns = ddl(T.StructType(schema.fields + IN_FORCE))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table}_runs ({columns}, `_group` INT, `_run` DATE) USING parquet "
            f"PARTITIONED BY (_group, _run) LOCATION '{lake.gold_root(name)}/none'"
        )
        if state.folders:
            parts = " ".join(f"PARTITION (_group = {g}, _run = DATE'{state.runs.get(g, date.max)}') LOCATION '{path}'" for g, path in state.folders.items())
            spark.sql(f"ALTER TABLE {table}_runs ADD IF NOT EXISTS {parts}")
        names = ", ".join(f"`{c}`" for c in [*schema.fieldNames(), "_group"])
        publish_view(spark, table, f"SELECT {names} FROM {table}_runs WHERE coalesce(_since <= _run, true) AND coalesce(_until > _run, true)")
    publish_reports(spark, database)
    return database


def run_release(lake: Lake, run_date: date, batches: dict[str, DataFrame]) -> str:
    """One refresh: clean and upsert the raw rows of each feed, then publish all
    four tables together."""
    tables = read_release(lake)
    now = datetime.combine(run_date + timedelta(days=1), time(), timezone.utc)

    def load(feed: str) -> TableState:
        cleaner, _ = CLEANERS[feed]
        return load_groups(lake, GOLD_SPECS[feed], tables[feed], gold_source(feed, cleaner(batches[feed])), now)

    with ThreadPoolExecutor(max_workers=len(batches)) as pool:
        done = dict(zip(batches, pool.map(load, batches)))
    return publish_release(lake, run_date, tables | done)


def landing_dates(raws: Iterable[DataFrame]) -> list[date]:
    """The dates on which any raw row landed, in order."""
    days = set()
    for raw in raws:
        days |= {r.day for r in raw.select(F.to_date("_ingested_at").alias("day")).where("day is not null").distinct().collect()}
    return sorted(days)


def release_history(lake: Lake, raw: dict[str, DataFrame]) -> DataFrame:
    """Replay one refresh per landing date, from empty gold tables, and return the
    log of all releases. Every refresh gets its release, once the tables are
    written."""
    days = landing_dates(raw.values())

    def load(feed: str) -> list[TableState]:
        landed = raw[feed].withColumn("_run", F.to_date("_ingested_at")).where("_run is not null")
        return load_runs(lake, GOLD_SPECS[feed], run_batches(feed, landed), days)

    with ThreadPoolExecutor(max_workers=8) as pool:
        tables = dict(zip(raw, pool.map(load, raw))) if days else {}
        names = sorted(version_name() for _ in days)
        releases = [(day, {feed: states[i] for feed, states in tables.items()}, names[i]) for i, day in enumerate(days)]
        list(pool.map(lambda release: publish_release(lake, *release), releases))
    if latest_version(lake.spark, lake.path("releases")) is None:
        return lake.spark.createDataFrame([], RELEASE).drop("parts")
    return lake.spark.read.schema(RELEASE).parquet(f"{lake.path('releases')}/*").drop("parts")


def gold_release_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per daily refresh and gold table: keys added, changed and seen again
    without a change, and the table's rows afterwards."""
    return release_history(Lake.fresh(spark, "releases"), {feed: read_raw(spark, source_dir, table) for feed, table in RAW_TABLE.items()})
