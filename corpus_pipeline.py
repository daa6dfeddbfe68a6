"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as Parquet and read
again as the next stage's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelane.llm import jaccard, langid, mixing, packing, quality
from carelane.settings import checkpointed, new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.quality(model, "text", "source", "lang")["accepted"])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that read like none of the languages in the table."""
    return docs.where(langid.language(langid.train(docs), "text")["accepted"])


def with_keys(docs: DataFrame) -> DataFrame:
    """Each document as ``row`` with a ``key``: its id if no other row has it, else a hash of the whole row, which only
    exact copies share."""
    rows = docs.select(F.struct("*").alias("row"))
    own, doc_id = F.xxhash64("row"), F.col("row.doc_id").cast("long")
    repeated = docs.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.count("*").alias("rows")).where("rows > 1")
    if repeated.isEmpty():
        return rows.select("row", F.coalesce(doc_id, own).alias("key"))
    marked = rows.join(repeated, doc_id == F.col("id"), "left")
    return marked.select("row", F.when(doc_id.isNull() | F.col("rows").isNotNull(), own).otherwise(doc_id).alias("key"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest key, which is its id if it has one of its own.

    Documents without an id, and different ones that share an id, are documents like any other.
    """
    keyed = with_keys(docs)
    groups = jaccard.near_duplicates(keyed.select("key", "row.text"), id_col="key", width=5, percent=80)
    kept = checkpointed(groups.where("key = component_id").groupBy("key").agg(F.count("*").alias("n")))
    single = keyed.join(kept.where("n = 1"), "key", "left_semi").select("row.*")
    repeated = kept.where("n > 1")
    if repeated.isEmpty():
        return single
    return single.unionByName(keyed.join(repeated, "key", "left_semi").dropDuplicates(["key"]).select("row.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out whole documents, so that sources come near their target shares.

    Documents without an id, and different ones that share an id, are counted and taken one by one.
    """
    keyed = with_keys(docs)
    taken = mixing.mix(keyed.select("key", "row.text", "row.source"), (3, 1, 2), total_share=1.5, most_epochs=2.0, id_col="key")
    copies = taken.groupBy("key").agg(F.max(F.round(F.try_divide("taken", "size"))).cast("int").alias("copies")).where("copies > 0")
    return keyed.join(copies, "key").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents' tokens in sequences of 4096; ``ids`` has each piece's token ids."""
    return packing.pack(packing.token_pieces(docs, capacity=4096, with_ids=True), capacity=4096, stored=False)


STAGES = [
    ("quality classifier", keep_good),
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; what is between them stays in a new shared folder."""
    out = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
