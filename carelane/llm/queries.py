"""The corpus operators over a folder of tables, with production parameters.

Each function takes ``(spark, folder)``, reads ``<table>.parquet`` there, applies one operator to the whole
table and returns one row per document, query or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelane.llm import chosen_paths, hyperplanes, langid, licenses, mixing, packing, pivots, quality, sharding, tries
from carelane.settings import checkpointed

#: Phrases that name a licence, wherever they stand.
PHRASES = (
    licenses.Template("mit", "mit license"),
    licenses.Template("apache", "apache license"),
    licenses.Template("gpl", "general public license"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product of 1/256 steps, of every fiftieth embedding."""
    steps = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double"))))
    vectors = _table(spark, folder, "embeddings").select("vec_id", steps.alias("embedding"))
    return pivots.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of documents with about equally many bytes; equal texts stand together."""
    records = _table(spark, folder, "documents").select(
        "doc_id",
        F.xxhash64("text").alias("key"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    sharded = sharding.shard_by_size(records, 16, id_col="doc_id")
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name or are placed under.

    ``score`` is 1 for a statement or text of a licence, 0.5 where one is only named, else 0.
    """
    found = licenses.find_licenses(_table(spark, folder, "documents"), PHRASES + licenses.STATEMENTS + licenses.TEXTS)
    base = F.filter("matches", lambda m: m["template"] < len(PHRASES))
    label = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda m: m["label"]))), ",")
    starts = F.transform("base", lambda m: m["first_word"])
    score = F.when(F.size("base") < F.size("matches"), 1.0).when(F.size("base") > 0, 0.5).otherwise(0.0)
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        label(F.col("base")).alias("base_labels"),
        label(F.col("matches")).alias("labels"),
        score.alias("score"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of one and a half times the corpus, sources weighted 3, 1, 2 in turn and repeated twice at most."""
    return mixing.mix(_table(spark, folder, "documents"), (3, 1, 2), total_share=1.5, most_epochs=2.0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = langid.train(docs.where(~held_out))
    found = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), langid.language(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.bits", "found.accepted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good rather than junk, and whether it is kept."""
    docs = _table(spark, folder, "documents")
    model = quality.train(docs, _table(spark, folder, "labels"))
    return docs.select("doc_id", quality.quality(model, "text", "source", "lang").alias("found")).select("doc_id", "found.score", "found.accepted")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 4096 tokens."""
    return packing.pack(packing.token_pieces(_table(spark, folder, "documents"), capacity=4096), capacity=4096)


def documents_to_keep(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay when one is kept of each group whose three-word shingles agree to 85 %."""
    groups = chosen_paths.similar_groups(_table(spark, folder, "documents"), width=3, percent=85)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def conversation_openings(conversations: DataFrame) -> DataFrame:
    """Every shared or single opening of conversations (id and array of turns), what sharing it saves, and a digest of
    the conversations that are this opening and no more."""
    trie = tries.prefix_trie(conversations)
    nodes = checkpointed(trie.nodes)
    digests = tries.id_digests(trie.ends)
    ended = nodes.where("end is not null").join(digests, "end").withColumnRenamed("digest", "ends_sha256")
    passed = nodes.where("end is null").withColumn("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_words").alias("saved_tokens"), "ends_sha256"]
    return ended.select(columns).unionByName(passed.select(columns))


def contrastive_pairs(vectors: DataFrame) -> DataFrame:
    """Five hard negatives for each of the five best matches of every hundredth vector, at 80 to 100 % of their score."""
    return hyperplanes.hard_negatives(vectors, F.col("vec_id") % 100 == 0, positives=5, negatives=5, window=(80, 100))
