"""Functions of ``(spark, data_dir)`` that apply the corpus operators to whole tables.

Each returns one row per document: its id and counts or digests of what the operator found.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm import personal_data as pii
from tabml.llm import decontamination, licenses, line_quality, quality, secrets, sharding, tokens
from tabml.llm import near_duplicates as dup
from tabml.llm import toxicity as tox
from tabml.sources import read_table


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal row counts, cut from a Hilbert curve over
    language, source and length.  A null text has no bytes; every row counts 16 bytes more."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.hilbert_shards(rows, ["lang", "source", "n_chars"], ["doc_id", "text_crc32"], 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def token_ids(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    ``model_path`` defaults to the 32k piece model in the folder that TOKENIZER_DIR names.
    ``spanned_bytes`` adds up the source bytes that the tokens cover.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = tokens.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    ids = F.col("encoded.ids")
    spanned = F.aggregate(F.arrays_zip("encoded.starts", "encoded.ends"), F.lit(0).cast("long"),
                          lambda total, s: total + s["ends"] - s["starts"])
    rows = encoded.select("doc_id", ids.alias("ids"), spanned.alias("spanned_bytes"))
    return tokens.decode(rows, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded.text"), 256).alias("decoded_sha256"), "spanned_bytes")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document: counts per kind and all spans."""
    found = pii.personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data.spans")
    basic = [k for k in pii.KINDS if k != "iban"]

    def of(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[of(k) for k in basic],
        F.sha2(_joined(F.filter(spans, lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
        _joined(spans).alias("spans"), of("iban"),
        F.array_max(F.transform(spans, lambda s: s["score"])).alias("top_score"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand inside ten consecutive words of a benchmark item."""
    found = decontamination.benchmark_hits(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                           read_table(spark, data_dir, "benchmark"))
    hits = F.aggregate("benchmark_hits.ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    items = F.col("benchmark_hits.items")
    return found.select("doc_id", F.col("benchmark_hits.n_words").cast("long").alias("n_words"), hits.alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def held_out(parts: int = 5, part: int = 0) -> Column:
    """Whether a document is kept from training: one part of several, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts == part


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by its nearest labelled examples; a fifth of the ids is
    kept from the examples, so that the scores can be judged on it."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scorer = tox.fit(documents, read_table(spark, data_dir, "labels"), usable=~held_out())
    score = F.col("toxicity.score")
    return tox.toxicity(documents, scorer).select(
        "doc_id", held_out().alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.neighbours.id").alias("nearest_examples"), F.col("toxicity.terms").alias("terms"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document: counts of the known formats and all spans."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", of("assign"), of("access"), of("hex"),
        F.sha2(_joined(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"), of("random"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept once lines that too many
    documents of its source share are taken out."""
    rows = quality.document_quality(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return rows.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "boilerplate_words")])


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    found = licenses.license_scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "license.n_words", F.col("license.n_exact").alias("n_base"),
        F.col("license.first").alias("first_word"), F.col("license.last").alias("last_word"),
        F.array_join("license.exact_labels", ",").alias("base_labels"),
        F.array_join("license.labels", ",").alias("labels"), "license.score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more over four-word shingles."""
    found = dup.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"), size=4, percent=85)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"))


def line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by its lines; a quarter of the ids is kept from training.
    ``n_bad_lines`` counts the lines that are likelier bad than good."""
    documents, unseen = read_table(spark, data_dir, "documents").select("doc_id", "text"), held_out(4, 2)
    model = line_quality.fit(documents, read_table(spark, data_dir, "labels"), usable=~unseen)
    score = F.col("line_quality.score")
    return line_quality.line_quality(documents, model).select(
        "doc_id", unseen.alias("held_out"), score, (score >= 0.7).cast("int").alias("predicted"),
        F.size(F.filter("line_quality.lines", lambda p: p < 0.5)).cast("long").alias("n_bad_lines"))
