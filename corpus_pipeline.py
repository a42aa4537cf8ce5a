"""From a raw corpus to training sequences: filter, deduplicate, decontaminate and pack documents.

Each stage takes the documents that the stage before kept, does its part on all
of them, and is written to shared storage before the next begins, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import remove_benchmark_passages
from quarry.llm.jaccard_join import BROADCAST_IDS, near_duplicates
from quarry.llm.line_dedup import drop_shared_lines, line_counts
from quarry.llm.packing import packed, tokenized_pieces
from quarry.llm.storage import stored
from quarry.llm.toxicity import fit_chain, without_label
from quarry.operators.joins import bounded_broadcast
from quarry.sources.files import read_table


def _measured(before: DataFrame, after: DataFrame) -> DataFrame:
    """The columns of ``before``, with ``n_chars`` counted anew where there is one."""
    if "n_chars" in before.columns:
        after = after.withColumn("n_chars", F.char_length("text").cast(before.schema["n_chars"].dataType))
    return after.select(*(F.col(f"`{c}`") for c in before.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic; those without words stay."""
    raw = read_table(spark, sf_dir, "documents")
    return without_label(docs, fit_chain(raw, read_table(spark, sf_dir, "labels"), ["quality", "toxic"]), "toxic")


def _numbered(docs: DataFrame) -> DataFrame:
    """Rows with a number of their own, since ids may repeat. A stored table gives a row the same number on each read."""
    return docs.withColumn("__row", F.monotonically_increasing_id())


def _further_copies(docs: DataFrame) -> DataFrame:
    """Numbers of the rows in each group of near copies but the first."""
    return near_duplicates(docs, id_col="__row").where("__row <> component_id").select("__row")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, where near copies count as one.

    Lines that only copies share stay, so that the next stage can keep one of each
    group. No row is dropped; NULL and empty texts stay as they are.
    """
    numbered = _numbered(docs)
    copies = bounded_broadcast(stored(_further_copies(numbered), "further-copies"), BROADCAST_IDS)
    again = line_counts(numbered.join(copies, "__row", "left_semi")).withColumn("n_docs", -F.col("n_docs"))
    counts = line_counts(docs).unionByName(again).groupBy("key").agg(F.sum("n_docs").alias("n_docs"))
    return _measured(docs, drop_shared_lines(docs, stored(counts, "line-counts"), min_docs=10))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, and all others.

    Equal rows are copies too. Rows are told apart even if they share an id, and
    those without words, NULL texts included, are copies of nothing.
    """
    numbered = _numbered(docs)
    return numbered.join(_further_copies(numbered), "__row", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the benchmark passages in them; no row is dropped."""
    return _measured(docs, remove_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096; a text without words has its end token alone."""
    pieces = tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
