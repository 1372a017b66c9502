"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Regexes match the standard formats. A character-level BiLSTM-CRF scans each text in full and adds what they miss,
such as ``ann [at] example [dot] org``, a phone number without a country code, or two adjacent card numbers.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.pii_examples import generate_examples_from_text
from hazeline.llm.pii_patterns import PII_KINDS, Span, is_plausible, find_pattern_spans
from hazeline.llm.span_tagger import EXAMPLE_CHARS, SpanTagger
from hazeline.llm.texts import annotate, slice_batches, decode_strings, row_struct

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


def generate_synthetic_examples(
    documents: DataFrame, max_documents: int = 1_000, num_examples: int = 16_000
) -> DataFrame:
    """Generate about ``num_examples`` labelled rows (text, spans) from a deterministic sample of up to ``max_documents``."""
    sampled_ids = (
        documents.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts = documents.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    examples_per_text = -(-num_examples // max(1, sampled_ids.count()))

    def generate_batch(texts: list[str]) -> dict:
        return {
            "examples": [
                list(generate_examples_from_text(text, examples_per_text))
                for text in texts
            ]
        }

    sampled_texts = texts.groupBy("doc_id").agg(F.min("text").alias("text"))
    examples = annotate(
        sampled_texts,
        generate_batch,
        f"examples array<struct<text: string, spans: {_SPANS_SCHEMA}>>",
        [],
    )
    return examples.select(F.inline("examples"))


def fit_tagger(
    labelled_df: DataFrame, max_examples: int = 16_000, steps: int = 800, seed: int = 0
) -> SpanTagger:
    """Train a tagger on rows of ``text`` and ``spans`` (kind, start, end), e.g. from ``generate_synthetic_examples``.

    Texts are split between spans into short examples, and a deterministic sample of at most ``max_examples`` is
    used. Spans that are null, of an unknown kind, or out of bounds are ignored.
    """
    df = labelled_df.select(
        F.col("text").cast("string"), F.col("spans").cast(_SPANS_SCHEMA)
    )

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            pairs = zip(decode_strings(batch["text"]), batch["spans"].to_pylist())
            yield pa.RecordBatch.from_pylist(
                [example for pair in pairs for example in _split_into_examples(*pair)],
                batch.schema,
            )

    examples = df.mapInArrow(split_texts, df.schema).orderBy(
        F.xxhash64("text", "spans"), "text"
    )
    return SpanTagger.trained(examples.take(max_examples), PII_KINDS, steps, seed)


def _split_into_examples(text: str, labels: list[dict] | None) -> Iterator[dict]:
    non_null_spans = (
        Span(**label) for label in labels or [] if label and None not in label.values()
    )
    valid_spans = (
        span
        for span in non_null_spans
        if span.kind in PII_KINDS and 0 <= span.start < span.end <= len(text)
    )
    pending, start = sorted(valid_spans, key=lambda span: -span.start), 0
    while start < len(text):
        end, example_spans = start + EXAMPLE_CHARS, []
        while pending and pending[-1].start < end:
            if pending[-1].end > end and pending[-1].start > start:
                end = pending[-1].start
            else:
                span = pending.pop()
                example_spans.append(
                    Span(span.kind, span.start - start, span.end - start)
                )
        yield {"text": text[start:end], "spans": example_spans}
        start = max([end, *(start + span.end for span in example_spans)])


def detect_spans(
    texts: list[str], tagger: SpanTagger
) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text, yield the regex spans and the plausible tagger spans that don't overlap them."""
    for text, tagged in zip(texts, tagger.spans(texts)):
        matched = find_pattern_spans(text)
        covered = bytearray(len(text) if tagged else 0)
        for _, start, end in matched if tagged else ():
            covered[start:end] = b"\1" * (end - start)
        candidates = (
            Span(kind, start, end)
            for kind, start, end in tagged
            if covered.find(1, start, end) < 0
        )
        yield matched, [span for span in candidates if is_plausible(text, span)]


def find_pii(
    documents: DataFrame, tagger: SpanTagger, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Annotate each row with the PII spans (kind, start, end in code points) in its ``text``.

    ``matched`` holds the regex matches, ordered by kind and start; matches of different kinds may overlap. ``tagged``
    holds the tagger's additional spans. Texts are never truncated, and null or empty ones have no spans. Duplicate rows
    get the same spans, columns not in ``keep`` are dropped, and empty input produces empty output.
    """

    def detect_batch(texts: list[str]) -> dict:
        return dict(zip(("matched", "tagged"), zip(*detect_spans(texts, tagger))))

    return annotate(
        documents,
        detect_batch,
        f"matched {_SPANS_SCHEMA}, tagged {_SPANS_SCHEMA}",
        keep,
    )


def mask_pii(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each span that ``find_pii`` detects in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder, using the kind of the earliest span. All rows and other columns
    are preserved, and null texts and texts without PII are left unchanged.
    """

    def mask_batch(texts: list[str]) -> dict:
        spans_per_text = (
            matched + tagged for matched, tagged in detect_spans(texts, tagger)
        )
        return {
            "masked": [
                _mask_spans(text, spans) if spans else None
                for text, spans in zip(texts, spans_per_text)
            ]
        }

    masked_df = annotate(
        documents.select(row_struct(documents), "text"),
        mask_batch,
        "masked string",
        ["row"],
    )
    return masked_df.select(
        F.col("row").withField("text", F.coalesce("masked", "row.text")).alias("row")
    ).select("row.*")


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.upper()}>"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
