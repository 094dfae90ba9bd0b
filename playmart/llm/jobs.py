"""Jobs that run each operator on a full table from a source directory, using production parameters."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    transform,
)

from playmart.llm import (
    credentials,
    decontamination,
    html_text,
    language_model,
    pieces,
    pii,
    quality,
    sharding,
)
from playmart.llm.jaccard import JaccardJoin
from playmart.llm.piece_model import PieceModel, load_piece_model
from playmart.llm.pii_labelers import STRICT_KINDS
from playmart.llm.repeats import remove_repeated_substrings
from playmart.session import configure


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{source_dir}/{name}.parquet")


def load_tokenizer(path: str | None = None) -> PieceModel:
    """Load the tokenizer model at `path`, defaulting to the 32k-vocabulary model in `TOKENIZER_DIR`."""
    return load_piece_model(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def _read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents").select("doc_id", "text")


def _span_report_columns(
    spans: Column, fixed_format_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return per-kind counts and a digest of `fixed_format_spans`, plus all spans serialized as kind:start:end."""

    def serialize_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(fixed_format_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        sha2(serialize_spans(fixed_format_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the PII spans in each document, using a classifier trained on the same documents."""
    docs = _read_documents(spark, source_dir)
    spans = col("personal_data")
    detections = pii.find_personal_data(
        docs, pii.train_classifier(docs), keep_text=False
    )
    return detections.select(
        "doc_id",
        *_span_report_columns(
            spans, F.filter(spans, lambda span: span.certain), STRICT_KINDS
        ),
    )


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the secret spans in each document and the estimated number of guesses to crack each secret."""
    spans = col("secrets")
    formats = list(credentials.SECRET_PATTERNS)
    return credentials.find_secrets(
        _read_documents(spark, source_dir), keep_text=False
    ).select(
        "doc_id",
        *_span_report_columns(
            spans, F.filter(spans, lambda span: span.kind.isin(formats)), formats
        ),
        spans.log10_guesses.alias("log10_guesses"),
        F.size(F.filter(spans, lambda span: span.weak)).cast("long").alias("n_weak"),
    )


def report_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's main metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = _read_documents(spark, source_dir)
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failure_condition = f"n_words < {quality.MIN_WORDS} OR 100 * n_repeat_words > {quality.MAX_REPEAT_PERCENT} * n_words"
    evaluated_docs = quality.apply_cascade(
        docs, quality.plan_cascade(docs), metrics, keep_text=False
    )
    return evaluated_docs.selectExpr(
        "doc_id", *metrics, f"{failure_condition} AS base_failed", "kept"
    )


def report_near_duplicates(
    spark: SparkSession, source_dir: str, width: int = 4, percent: int = 85
) -> DataFrame:
    """Report each document's shingle count and the smallest id in its connected component of near-duplicates."""
    components = JaccardJoin(
        _read_documents(spark, source_dir), width, percent
    ).components()
    return components.select("doc_id", "n_shingles", "component_id")


def report_repeated_substrings(
    spark: SparkSession, source_dir: str, min_length: int = 200
) -> DataFrame:
    """Report how much substring deduplication removes from each document, with a digest of the remaining text."""
    return remove_repeated_substrings(
        _read_documents(spark, source_dir), min_length
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def report_language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's language model score and unigram baseline, holding out 20% of documents from training."""
    docs = _read_documents(spark, source_dir)
    held_out = expr("crc32(binary(string(doc_id))) % 5 <=> 1")
    model = language_model.train_language_model(docs.filter(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def report_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it contains."""
    docs = _read_documents(spark, source_dir)
    leaks = decontamination.find_leaks(docs, read_table(spark, source_dir, "benchmark"))
    return decontamination.flag_contaminated(docs, leaks)


def extract_page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    return html_text.extract_text(
        read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    )


def token_ids(
    spark: SparkSession, source_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as token ids and report whether they round-trip to the original text."""
    return pieces.encode_texts(
        _read_documents(spark, source_dir),
        load_tokenizer(model_path),
        verify=True,
        keep_text=False,
    )


def shards(spark: SparkSession, source_dir: str, n_shards: int = 16) -> DataFrame:
    """Build a manifest of each document's size, checksum and shard placement, plus its shard with `n_shards + 1`."""
    text = coalesce("text", lit("")).cast("binary")
    size = (octet_length(text).cast("long") + 1).alias("size")
    manifest = _read_documents(spark, source_dir).select(
        "doc_id", size, crc32(text).alias("text_crc32"), lit("key").alias("law")
    )
    assignments = sharding.assign_shards(manifest, n_shards)
    return assignments.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", n_shards + 1)
    )
