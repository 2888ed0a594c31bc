"""From raw documents to packed training sequences.

Each stage takes all that the one before it kept. Its result is written as a
table and read back, so a stage never repeats the work of another, and a run
that stops can go on from the last table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.benchmark_overlap import with_overlap
from tarmac.llm.packing import pack_documents
from tarmac.llm.pseudonyms import session_key, with_pseudonyms
from tarmac.llm.quality import keep_good
from tarmac.llm.shingle_join import keep_one_of_each_group
from tarmac.llm.subwords import tokenizer_path
from tarmac.llm.texts import documents, keep_table


def _free_name(docs: DataFrame) -> str:
    """A name that no column of ``docs`` has."""
    return "_" * (1 + max((len(c) for c in docs.columns), default=0))


def _with_text(docs: DataFrame, found: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` from ``found``, with another text and, if there
    is one, its length."""
    found = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    name = _free_name(docs)
    found = with_overlap(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"), name=name)
    return _with_text(docs, found, F.coalesce(f"{name}.clean_text", "text"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data with pseudonyms of the same format, under the
    session's key."""
    return _with_text(docs, with_pseudonyms(docs, session_key(spark), name=_free_name(docs)), F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the token ids of related documents into sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", cut_benchmark_passages),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``.

    Documents without text go in the first stage. Of rows with equal or nearly
    equal texts one stays, whatever their ids. Extra columns stay until the
    texts are packed. An empty table gives no sequences.
    """
    docs = documents(spark, source_dir)
    for name, stage in STAGES:
        docs = keep_table(stage(spark, docs, source_dir), name.replace("_", "-"))
    return docs
