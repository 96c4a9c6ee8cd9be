"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept, and its result is written to the
shared folder before the next one reads it. A lost executor thus costs a part
of one stage, and every stage can be looked at afterwards.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkreach.llm.decontamination import without_benchmark
from talkreach.llm.jaccard_join import one_of_each_group
from talkreach.llm.line_templates import drop_recurring_lines
from talkreach.llm.packing import packed_documents
from talkreach.llm.quality_labels import good_documents
from talkreach.llm.storage import documents, table, written
from talkreach.llm.toxicity import toxic_words, without_toxic


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the learned quality scorer accepts and that are not toxic."""
    return without_toxic(good_documents(docs), toxic_words(docs, table(spark, tables, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without lines that an earlier one has; those with nothing else go."""
    cleaned = drop_recurring_lines(docs).where("dropped_lines = 0 or trim(text) != ''")
    length = F.when(F.col("dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark(docs, table(spark, tables, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = documents(spark, tables)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
