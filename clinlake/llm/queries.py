"""The operators applied to the tables of a corpus folder.

Every function takes (spark, folder) and returns one row for each document,
page or match, with numbers and checksums in place of long texts.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.llm import (
    bpe,
    clustering,
    decontamination,
    language,
    licenses,
    perplexity,
    quality,
    repeats,
    secrets,
    simhash,
    token_files,
    urls,
    whitening,
)
from clinlake.llm.text import read_table
from clinlake.session import checkpoint_dir, checkpointed

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def vocabulary(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _held_out(of: int, remainder: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == remainder


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts of the known forms, a checksum of their spans, and all spans."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed(of_kind(*secrets.KINDS[:3])), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by the rules above or else by the URL model."""
    labelled = spark.createDataFrame(
        [(u, True) for u in urls.BLOCKED_URLS] + [(u, False) for u in urls.KEPT_URLS], "url string, blocked boolean")
    judged = urls.judge_urls(read_table(spark, folder, "pages"), URL_RULES, urls.train(labelled))
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the smallest id of its group of near-duplicates."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs, held_out = read_table(spark, folder, "documents"), _held_out(4, 2)
    model = language.train(docs.where(~held_out))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document encoded and decoded again: number and checksum of its ids, checksum of the decoded text."""
    words = vocabulary("word_bpe_49k.json")
    decoded = bpe.decode_tokens(bpe.encode_texts(read_table(spark, folder, "documents"), words), words)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, written to the shared folder, and where each document lies in them."""
    target = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4()}"
    token_files.write_token_files(read_table(spark, folder, "documents"), target, vocabulary("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, target).withColumnsRenamed({"id": "doc_id", "token_crc32": "ids_crc32"})


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 35 words or more that occur again."""
    kept = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, learned from the labels of two thirds of them."""
    docs, held_out = read_table(spark, folder, "documents"), _held_out(3, 1)
    model = quality.train(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether it passes the rules and its language's perplexity band."""
    docs = read_table(spark, folder, "documents")
    judged = perplexity.apply_rules(perplexity.measure(docs, perplexity.train(docs)))
    return judged.select("doc_id", *perplexity.COUNTS, "base_failed", "kept", "language", "log_perplexity", "band")


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on the first four whitened components, with figures that show how well they are whitened."""
    found, model = whitening.whiten(read_table(spark, folder, "embeddings"))
    n, error, trace = (model.n, model.identity_error, model.trace) if model else (0, 0.0, 1.0)
    shares = F.array(*[F.lit(float(e / trace)) for e in model.eigenvalues] if model else []).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding after five rounds from 40 centroids, with distances and a checksum of its centroid."""
    vectors = read_table(spark, folder, "embeddings")
    found, centroids = clustering.cluster_vectors(vectors, clustering.hashed_starts(clustering.usable(vectors)))
    found = checkpointed(found)
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # a row for each centroid
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    named = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return found.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.get(F.array(*map(F.lit, digests)).cast("array<string>"), F.col("cluster")).alias("centroid_sha256"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes, and where the first and last phrase that names one starts."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents"))
    starts, named = F.transform("phrases", lambda p: p.start), F.transform("phrases", lambda p: p.label)
    quoted = F.transform("notices", lambda n: n.label)
    covered = F.coalesce(F.array_max(F.transform("notices", lambda n: n.covered)), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"), F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, quoted)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(covered).alias("score"))
