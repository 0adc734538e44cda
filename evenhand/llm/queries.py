"""Queries that run each corpus operator on a full table, reducing large outputs to digests.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding), each a Parquet file or directory in ``tables_dir``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.llm import bpe, language, personal_data, quality
from evenhand.llm.cross_entropy import cross_entropy_difference
from evenhand.llm.decontamination import PositionalIndex
from evenhand.llm.embeddings import find_near_duplicate_vectors
from evenhand.llm.recognizers import BASE_KINDS
from evenhand.llm.simhash import find_near_duplicate_groups
from evenhand.llm.substrings import remove_repeated_passages
from evenhand.llm.warc import Archive
from evenhand.operators.lookup import Lookup
from evenhand.runtime import new_scratch_path, spread

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag a 20% holdout split (null if doc_id is null). Training excludes true and null rows."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, with its probability and a rejection flag."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit_language_model(docs.filter(~held_out()))
    predictions = language.identify_language(spread(docs), model)
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "rejected")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 4.
    """
    docs = spread(read_table(spark, tables_dir, "documents"))
    groups = find_near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def target_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document against those labelled good and non-toxic; lower is more similar."""
    labels = read_table(spark, tables_dir, "labels")
    target = labels.filter("quality = 1 AND toxic = 0").select(
        "doc_id", F.lit(True).alias("wanted")
    )
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    flagged_docs = Lookup.of(target.distinct()).join(docs, ["doc_id"], "left")
    return cross_entropy_difference(flagged_docs, in_target="wanted")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with base span counts by kind."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    docs = read_table(spark, tables_dir, "documents")
    annotated_docs = personal_data.find_personal_data(
        docs, personal_data.fit_span_classifier(docs)
    )
    base_spans = F.filter("spans", lambda span: span.base)
    return annotated_docs.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping first occurrences, and summarise each document."""
    docs = spread(read_table(spark, tables_dir, "documents"))
    return remove_repeated_passages(docs, window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def archive_round_trip(
    spark: SparkSession, tables_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read them back through the URL index, and return record metadata."""
    pages = read_table(spark, tables_dir, "pages")
    archive = Archive.write(pages, archive_dir or new_scratch_path(spark, "archive"))
    return archive.read(archive.lookup(pages)).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    index = PositionalIndex.build(spread(read_table(spark, tables_dir, "documents")))
    report = index.contamination(read_table(spark, tables_dir, "benchmark"), window=10)
    items_as_text = F.array_join(
        F.sort_array(F.col("items").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(items_as_text, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group at a cosine threshold of 0.9."""
    return find_near_duplicate_vectors(
        read_table(spark, tables_dir, "embeddings"), threshold=0.9
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's probability of good quality and its prediction at threshold 0.3."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    model = quality.fit_quality_model(docs, labels.filter(~held_out()))
    scored = quality.score_quality(spread(docs), model, threshold=0.3)
    return scored.select("doc_id", held_out(), "score", "predicted")


def token_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    docs = spread(read_table(spark, tables_dir, "documents"))
    tokenized = bpe.encode_and_decode(docs, load_tokenizer(tokenizer_dir))
    return tokenized.select("doc_id", *token_digests())


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.BytePairTokenizer:
    """Load the word-level tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return bpe.BytePairTokenizer.from_file(directory / TOKENIZER_FILE)


def token_digests() -> list[Column]:
    """Build ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for round-tripped documents."""
    ids_as_text = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return [
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_as_text, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
