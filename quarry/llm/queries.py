"""Ready-made reports over the tables ``documents``, ``benchmark``, ``labels`` and ``embeddings`` of a folder."""

from __future__ import annotations

import hashlib
import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import benchmark_overlap
from quarry.llm.jaccard_join import near_duplicates
from quarry.llm.language import fit_profiles, predicted_languages
from quarry.llm.line_dedup import drop_shared_lines, line_counts
from quarry.llm.merkle import folded, manifest, proof_digest, row_digest
from quarry.llm.nearest import nearest_neighbours
from quarry.llm.packing import packed, tokenized_pieces
from quarry.llm.part_codes import part_codes
from quarry.llm.pii import KINDS as PII_KINDS
from quarry.llm.pii import personal_data
from quarry.llm.secret_scan import KINDS as SECRET_KINDS
from quarry.llm.secret_scan import secret_findings, span_list
from quarry.llm.segment_search import greatest_products
from quarry.llm.sharding import sharded
from quarry.llm.storage import stored
from quarry.llm.toxicity import fit_chain, predicted_labels
from quarry.operators.joins import materialized_broadcast
from quarry.sources.files import read_table


def _number(field: str, value: int | str) -> Column:
    """How many spans in ``base`` have this value."""
    return F.size(F.filter("base", lambda x: x[field] == value)).cast("long")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = drop_shared_lines(docs, stored(line_counts(docs), "line-counts"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of ten or more words from benchmark items."""
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), n=10)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens go in training sequences of 4096."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenized_pieces(read_table(spark, folder, "documents"), path)
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles, exact copies included."""
    return near_duplicates(read_table(spark, folder, "documents"))


def toxicity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities that each document is of good quality and toxic, learned from the labelled documents."""
    docs = read_table(spark, folder, "documents")
    model = fit_chain(docs, read_table(spark, folder, "labels"), ["quality", "toxic"])
    return predicted_labels(docs, model).withColumn("toxic", F.col("p_toxic") >= 0.5)


def secret_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, and how many of them may be live: a single source has them."""
    found = secret_findings(read_table(spark, folder, "documents"), repo_col="doc_id", owner_col="source")
    counts = [_number("order", i).alias(f"n_{kind}") for i, kind in enumerate(SECRET_KINDS[:-1])]
    n_live = F.size(F.filter("findings", lambda x: x["live"])).cast("long")
    return found.select("doc_id", *counts, F.sha2(span_list("base"), 256).alias("base_sha256"), span_list("findings").alias("spans"), n_live.alias("n_live"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = predicted_languages(docs, fit_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of each document, with at most 32 MiB of text in each shard."""
    return sharded(read_table(spark, folder, "documents"), max_bytes=32 << 20)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, payment cards and phone numbers in each document."""
    found = personal_data(read_table(spark, folder, "documents"))
    counts = [_number("kind", kind).alias(f"n_{kind}") for kind in PII_KINDS]

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("findings").alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def greatest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the greatest inner products for every fiftieth vector, exactly."""
    vectors = read_table(spark, folder, "embeddings")
    return greatest_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector in sixteen bytes, what that loses, and what all vectors with its label lose together."""
    coded, books = part_codes(read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    entries = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    error = F.aggregate("errors", F.lit(0).cast("long"), lambda total, x: total + x)
    rows = stored(coded.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), error.alias("error")), "vector-codes")
    totals = materialized_broadcast(rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    joined = rows.join(totals, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(entries).alias("codebooks_sha256"))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's proof in a manifest grouped by language, tried on texts of which a third lost their capitals.

    A document is verified if the changed one, or the unchanged where there is no
    change, still leads to the root of the manifest.
    """
    docs = read_table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, row_digest(*fields, lower))
    leaves = docs.select("doc_id", "lang", row_digest(*fields, "text").alias("leaf"), tampered.alias("tampered"))
    found = manifest(leaves, "lang", "doc_id").withColumn("folded_root", folded(F.coalesce("tampered", "leaf"), "path"))
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest("path").alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
