"""Named text jobs: ``(spark, folder of tables) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import leaks, main_text, near_copies, packing, personal_data, quality, repeats, toxicity, warc
from meterline.llm.tables import table
from meterline.session import new_work_dir


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near copies."""
    return near_copies.near_copies(table(spark, root, "documents"))


def passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier ones, with a digest of what is left."""
    cut = repeats.remove_repeats(table(spark, root, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack(table(spark, root, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's measures and whether it is worth keeping."""
    return quality.judge(table(spark, root, "documents"), table(spark, root, "labels"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page."""
    return main_text.main_text(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from learning, to measure accuracy on."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    scores = toxicity.score_toxicity(table(spark, root, "documents"), table(spark, root, "labels").filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages into web archives in shared storage, read them back and report each record."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(table(spark, root, "pages"), path)
    payload_digest = F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(F.col("payload_digest"))
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", payload_digest.alias("payload_digest"), "record_type", "refers_to")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = personal_data.find_personal_data(table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return leaks.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))
