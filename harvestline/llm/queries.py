"""Corpus jobs over a folder of tables, each taking ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestline.llm import (
    bpe,
    clusters,
    fingerprints,
    languages,
    lines,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    phrases,
    repeats,
    token_counts,
    top_k,
)
from harvestline.llm.tokenizers import vocabulary_path
from harvestline.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, vocabulary_path("byte_bpe_50k.json")).drop("text")


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How fingerprints react to an edit: the last quarter of every document is
    replaced by the beginning of the next one."""
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = fingerprints.with_next(
        fingerprints.with_fingerprints(docs), "doc_id", ["text", "fingerprint"]
    )
    n = F.char_length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = paired.withColumn(
        "edited", F.concat(F.left("text", n - quarter), F.left("next.text", quarter))
    ).withColumn("edited_print", fingerprints.fingerprint(F.col("edited")))
    return edited.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_hex(F.col("fingerprint")).alias("fingerprint"),
        fingerprints.as_hex(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next.fingerprint")).alias("near_next"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word runs."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs, similarity=0.85, words=3)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best partners of every 20th embedding by integer inner product."""
    vectors = read_table(spark, root, "embeddings").select(
        "vec_id", top_k.scaled_components(F.col("embedding"), 64).alias("vector")
    )
    return top_k.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20, "vec_id")


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind and all positions."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without strings of 400 repeated bytes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text that they decode to, as digests."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    vocabulary = vocabulary_path("byte_bpe_50k.tiktoken")
    encoded = bpe.encode_documents(docs, vocabulary)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decoded(F.col("token_ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def without_frequent_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten or more documents hold."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return lines.drop_frequent_lines(docs, min_documents=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mix that evens out its sources."""
    docs = read_table(spark, root, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, and whether its text is in a known one."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    found = languages.identify(docs, languages.fit(docs), declared="lang", levels=["source"])
    return found.select("doc_id", "source", "language", "probability", F.col("recognized").alias("kept"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page from its text, markup and address."""
    model = languages.fit(read_table(spark, root, "documents"))
    pages = languages.page_columns(read_table(spark, root, "pages"))
    found = languages.identify(pages, model, declared="declared", levels=["suffix", "domain", "host"])
    return found.select("page_id", "host", "declared", "language", "probability", "recognized")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its cluster, its distance and its centroid's digest."""
    vectors = read_table(spark, root, "embeddings").select(
        "vec_id", top_k.scaled_components(F.col("embedding"), 64).alias("vector")
    )
    assigned, centroids = clusters.cluster_vectors(vectors, clusters=16, rounds=3, key="vec_id")
    digests = F.array([F.sha2(F.lit(",".join(map(str, c))), 256) for c in centroids]).cast("array<string>")
    return clusters.with_inertia(assigned).withColumn("centroid_sha256", F.get(digests, F.col("cluster")))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    docs = read_table(spark, root, "documents").select("lang", "text")
    return phrases.best_collocations(phrases.collocations(docs), 2000).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every part of every document lies in sequences of at most 4096 tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, vocabulary_path("word_bpe_49k.json")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset")
    )
