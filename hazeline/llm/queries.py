"""Named queries for the corpus operators. Each takes a SparkSession and a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.decontamination import find_leaks
from hazeline.llm.embedding_dedup import cluster_embeddings
from hazeline.llm.languages import fit_language_identifier
from hazeline.llm.packing import pack_sequences
from hazeline.llm.page_archive import resolve_archived_pages, pages_to_warc_chunks
from hazeline.llm.pii import find_pii, fit_tagger, generate_synthetic_examples
from hazeline.llm.pii_patterns import PII_KINDS
from hazeline.llm.quality import QUALITY_THRESHOLD, QualityModel, fit_quality_model
from hazeline.llm.tables import is_held_out, load
from hazeline.llm.text_dedup import cluster_near_duplicates
from hazeline.llm.tokens import count_tokens
from hazeline.llm.warc import read_archives, write_archives
from hazeline.workspace import run_folder

TOKEN_LIMIT = 512


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains benchmark items, verbatim or edited."""
    return find_leaks(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document.

    The four per-kind counts and ``base_sha256`` cover regex matches only. ``spans`` lists those matches together with
    the ``n_tagged`` spans added by the tagger, formatted as kind:start:end.
    """
    documents = load(spark, data_dir, "documents")
    pii_df = find_pii(documents, fit_tagger(generate_synthetic_examples(documents)))
    matched = F.col("matched")
    return pii_df.select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(matched, kind))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        F.sha2(_format_spans(matched), 256).alias("base_sha256"),
        _format_spans(F.concat("matched", "tagged")).alias("spans"),
        F.size("tagged").cast("bigint").alias("n_tagged"),
    )


def _filter_spans_by_kind(spans: Column, kind: str) -> Column:
    return F.sort_array(F.filter(spans, lambda span: span["kind"] == kind))


def _format_spans(spans: Column) -> Column:
    sorted_spans = F.concat(*(_filter_spans_by_kind(spans, kind) for kind in PII_KINDS))
    return F.array_join(
        F.transform(
            sorted_spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the languages of each document, excluding held-out documents from training."""
    documents = load(spark, data_dir, "documents")
    predictions = fit_language_identifier(documents.filter(~is_held_out())).identify(
        documents
    )
    proportions_json = F.to_json("proportions").alias("proportions")
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        proportions_json,
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those with more than ``TOKEN_LIMIT`` tokens."""
    return count_tokens(load(spark, data_dir, "documents")).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared directory, then read them back and summarise the records."""
    files = write_archives(
        pages_to_warc_chunks(load(spark, data_dir, "pages")),
        run_folder(spark, "archives"),
    )
    return resolve_archived_pages(read_archives(files))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's links (cosine similarity of at least 0.95) and its near-duplicate cluster."""
    return cluster_embeddings(load(spark, data_dir, "embeddings"))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the held-out set."""
    return fit_quality_model(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "labels").filter(~is_held_out()),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document and flag whether it meets ``QUALITY_THRESHOLD``."""
    scored = quality_model(spark, data_dir).score(load(spark, data_dir, "documents"))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_passages",
        "top_passage",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document's tokens in packed training sequences of 512 to 8,192 tokens."""
    return pack_sequences(count_tokens(load(spark, data_dir, "documents")))


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a 75% overlap threshold on five-word shingles."""
    return cluster_near_duplicates(load(spark, data_dir, "documents"))
