"""From raw documents to packed training sequences: filter, deduplicate, mask and pack.

Each stage takes the documents that its predecessor kept, whole, and returns
what it keeps with the same columns; the last one returns the packed pieces.
Between stages the documents are stored in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm.frames import stored
from nimbus.llm.packing import pack_documents
from nimbus.llm.personal_data import mask_personal_data
from nimbus.llm.quality import quality_of, train_quality
from nimbus.llm.similar_texts import similar_text_groups
from nimbus.llm.toxicity import toxicity_of, train_toxicity
from nimbus.session import job
from nimbus.sources.tables import read_table


@job
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the lexicon learned from ``labels`` doesn't call toxic."""
    lexicon = train_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity_of(F.col("text"), lexicon)["predicted"] == 0)


@job
def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and the model trained from ``labels``."""
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_of(F.col("text"), model)["kept"])


@job
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of similar documents, the one with the smallest id; documents without an id stay.

    Rows that share an id but not their text are documents of their own.
    """
    key = "row_key"
    while key in map(str.lower, docs.columns):
        key += "_"
    keyed = docs.where("doc_id is not null").withColumn(key, F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2))
    groups = similar_text_groups(keyed.select(F.col(key).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias(key), "component_id").distinct()
    first = keyed.select(key, F.col("doc_id").alias("id")).join(groups, key).groupBy("component_id").agg(F.min(F.struct("id", key)).alias("first"))
    kept = keyed.join(first.select(f"first.{key}"), key, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


@job
def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by the name of its kind and ``n_chars`` counted anew."""
    masked = docs.withColumn("text", mask_personal_data(F.col("text")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


@job
def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents as pieces of fixed windows."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good),
    ("similar texts", keep_one_of_similar),
    ("personal data", mask_private),
    ("packing", pack),
]


@job
def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
