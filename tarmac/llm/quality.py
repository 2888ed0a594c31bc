"""Quality rules: a table of thresholds compiled into one Spark projection.

Every metric and every rule is a built-in Spark expression over a document's
own text, so the scan, the metrics and the verdict run as one stage without a
shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import documents

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it was on are with as be at by this from or an not have has "
    "der die das und ist nicht ein eine zu den von mit auf für im dem des sich als auch es an werden aus er hat dass sie nach wird bei "
    "le la les et un une est que qui dans pour pas sur au par il du en avec ce sont plus "
    "el los las y de se del lo no una su con al como más pero sus o este sí porque esta entre"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``least <= metric <= most``; a bound of None is
    open."""

    name: str
    metric: str
    least: float | None = None
    most: float | None = None


#: The production rules. Ratios are per word unless the name says otherwise.
RULES = (
    Rule("few_words", "n_words", least=50),
    Rule("repeated_phrases", "repeat_ratio", most=0.5),
    Rule("symbols", "symbol_ratio", most=0.1),
    Rule("word_length", "mean_word_chars", least=3, most=10),
    Rule("stop_words", "stop_word_ratio", least=0.06),
    Rule("repeated_lines", "dup_line_ratio", most=0.4),
    Rule("capitals", "capital_ratio", most=0.3),
)


def _bound(value: Column, then) -> Column:
    """Evaluate ``value`` once and hand it to ``then``."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice.

    Windows are compared by 64-bit hash. Only a text with equal windows goes
    on: its windows are sorted, neighbours that agree are repeated, and each
    repeated window, by position, covers min(3, distance) new words.
    """

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def count(ordered: Column) -> Column:
            same = F.zip_with(
                ordered, F.slice(ordered, 2, 1 << 30), lambda x, y: F.when(x["h"] == y["h"], F.array(x["i"], y["i"]))
            )
            at = F.sort_array(F.array_distinct(F.flatten(F.array_compact(same))))
            start = F.struct(F.lit(-3).alias("at"), F.lit(0).alias("n"))
            step = lambda s, p: F.struct(p.alias("at"), (s["n"] + F.least(F.lit(3), p - s["at"])).alias("n"))
            return F.aggregate(at, start, step, lambda s: s["n"])

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_bound(placed, count))

    def window_hashes(hashes: Column) -> Column:
        all_starts = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
        return F.slice(all_starts, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))

    return _bound(_bound(F.transform(words, lambda w: F.xxhash64(w)), window_hashes), covered)


def metrics(text: Column) -> dict[str, Column]:
    """The counts of one text, by name. Null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    return {
        "words": words,
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long"),
        "n_capitals": F.length(F.regexp_replace(text, "\\P{Lu}+", "")).cast("long"),
    }


def _verdict(rules: tuple[Rule, ...]) -> Column:
    """The names of the rules that a row of metrics breaks."""
    broken = []
    for rule in rules:
        value = F.col(rule.metric)
        outside = F.lit(False)
        if rule.least is not None:
            outside = outside | (value < rule.least)
        if rule.most is not None:
            outside = outside | (value > rule.most)
        broken.append(F.when(outside, F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add a struct column ``quality`` with every metric, ``broken`` (names of
    the rules that the text breaks), ``base_failed`` and ``kept``.

    All other columns stay as they are, except one already called
    ``quality``, which is replaced. A null or empty text has no words and is
    rejected by the length rule. Repeated rows are judged one by one.
    """
    counted = metrics(F.col("text"))
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *[c.alias(k) for k, c in counted.items()])
    sized = inner.withColumns({"n_words": F.size("words").cast("long"), "n_repeat_words": _repeated_words(F.col("words")).cast("long")})
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    ratios = sized.withColumns(
        {
            "repeat_ratio": F.col("n_repeat_words") / per_word,
            "symbol_ratio": F.col("n_symbols") / per_word,
            "mean_word_chars": F.col("word_chars") / per_word,
            "stop_word_ratio": F.col("n_stop_words") / per_word,
            "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
            "capital_ratio": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        }
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_capitals"]
    judged = ratios.withColumns({"broken": _verdict(rules), "base_failed": failed})
    fields = [*names, "stop_word_ratio", "capital_ratio", "broken", "base_failed"]
    verdict = F.struct(*fields, (~F.col("base_failed") & (F.size("broken") == 0)).alias("kept"))
    return judged.select("row", verdict.alias("quality")).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c != "quality"], "quality"
    )


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    columns = docs.columns
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("source"), F.col("text"))
    return judge(source, rules).where("quality.kept").select(*[F.col("source")[c].alias(c) for c in columns])


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's counts and whether it is worth training on."""
    judged = judge(documents(spark, source_dir).select("doc_id", "text"))
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")
    return judged.select("doc_id", *[F.col(f"quality.{f}").alias(f) for f in fields])
