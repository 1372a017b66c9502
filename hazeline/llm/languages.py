"""Language identification for documents that may mix several languages.

Each language is a distribution over hashed character n-grams. A document is a mixture in which every short segment
is drawn from one language. Expectation-maximization (EM) estimates the proportions, and forward selection adds
languages as long as each improves the log-likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    slice_by_size,
    concat_ranges,
)
from hazeline.llm.texts import (
    annotate,
    code_points,
    fold,
    case_folding_table,
    slice_batches,
    decode_strings,
)

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 16
_NUM_BUCKETS = 2**_BUCKET_BITS
_SMOOTHING = 0.1

_SEGMENT_CHARS = 48
_EM_STEPS = 8
_ELEMENT_BATCH_SIZE = 1 << 19


def _ngram_buckets(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, yield the hash bucket of the n-gram ending at each character. N-grams never span two words.

    ``letters`` is 0 between words. N-grams that are not part of a word and its two delimiters map to bucket 0.
    """
    padded = np.concatenate([np.zeros(_MAX_NGRAM_ORDER, np.uint32), letters])
    is_letter = padded != 0
    hashes = np.zeros(len(letters), np.uint32)
    is_valid = is_letter[_MAX_NGRAM_ORDER:]
    for lag in range(_MAX_NGRAM_ORDER):
        lagged = slice(_MAX_NGRAM_ORDER - lag, len(padded) - lag)
        hashes = (hashes + padded[lagged] + 1) * np.uint32(0x9E3779B1)
        if lag == 1:
            is_valid = is_valid | is_letter[lagged]
        yield (hashes >> (32 - _BUCKET_BITS)) * is_valid
        if lag >= 1:
            is_valid = is_valid & is_letter[lagged]


@dataclass(frozen=True)
class LanguageMixture:
    """A language identification model with log-probabilities per n-gram bucket (rows) and language (columns).

    Each additional language must improve a document's log-likelihood by more than ``penalty + log(n_segments) / 2``.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    letters: np.ndarray
    penalty: float = 10.0

    def identify(
        self, documents_df: DataFrame, passthrough_cols: tuple[str, ...] = ("doc_id",)
    ) -> DataFrame:
        """Predict each row's language ``proportions``, dominant language ``lang_pred``, and ``score`` from 0 to 1.

        The score is the dominant language's proportion times its posterior against the languages outside the mixture.
        Only ``text`` is used, without truncation. If it is null or has no letters, or the model has no languages, the
        result is 'und' with score 0. Ties are broken by language name. Duplicate rows get the same result, only
        ``passthrough_cols`` are carried over, and empty input returns an empty result.
        """
        schema = "lang_pred string, score double, proportions map<string, double>"
        return annotate(documents_df, self._identify, schema, passthrough_cols)

    def _identify(self, texts: list[str]) -> dict:
        codes, offsets = code_points(texts)
        letters = fold(codes, self.letters)
        labels = np.array([*self.languages, UNDETERMINED])
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        proportions = np.zeros((len(texts), len(self.languages)))
        if self.languages:
            has_letters = np.maximum.reduceat(letters, offsets[:-1]) > 0
            log_likelihoods, segment_counts = self._segment_likelihoods(
                letters, offsets
            )
            proportions = (
                select_mixtures(log_likelihoods, segment_counts, self.penalty).T
                * has_letters[:, None]
            )
            totals = np.add.reduceat(
                log_likelihoods, lengths_to_offsets(segment_counts)[:-1], axis=1
            ).T
            predictions = np.where(has_letters, proportions.argmax(axis=1), predictions)
            log_ratios = totals - np.take_along_axis(
                totals, proportions.argmax(axis=1)[:, None], axis=1
            )
            scores = proportions.max(axis=1) / (
                1
                + (np.exp(np.minimum(log_ratios, 50)) * (proportions == 0)).sum(axis=1)
            )
        text_idx, lang_idx = np.nonzero(proportions)
        map_offsets = lengths_to_offsets(np.count_nonzero(proportions, axis=1)).astype(
            np.int32
        )
        proportion_maps = pa.MapArray.from_arrays(
            map_offsets,
            pa.array(labels[lang_idx], pa.string()),
            proportions[text_idx, lang_idx],
        )
        return {
            "lang_pred": labels[predictions],
            "score": np.minimum(scores, 1),
            "proportions": proportion_maps,
        }

    def _segment_likelihoods(
        self, letters: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihoods, shape (languages, segments), and the number of segments per text."""
        lengths = np.diff(offsets)
        segment_counts = -(-lengths // _SEGMENT_CHARS)
        text_idx = parent_indices(segment_counts)
        segment_offsets = np.append(
            offsets[text_idx]
            + concat_ranges(0, segment_counts)
            * lengths[text_idx]
            // segment_counts[text_idx],
            len(letters),
        )
        buckets_by_order = list(_ngram_buckets(letters))
        log_likelihoods = np.empty((len(self.languages), len(text_idx)))
        for chunk in slice_by_size(
            np.diff(segment_offsets), _ELEMENT_BATCH_SIZE // len(self.languages)
        ):
            char_slice = slice(
                segment_offsets[chunk.start], segment_offsets[chunk.stop]
            )
            char_log_probs = sum(
                self.log_probabilities.take(buckets[char_slice], axis=0)
                for buckets in buckets_by_order
            )
            log_likelihoods[:, chunk] = np.add.reduceat(
                char_log_probs, segment_offsets[chunk] - char_slice.start
            ).T
        # Normalize, since every character was counted once per n-gram order.
        return log_likelihoods / _MAX_NGRAM_ORDER, segment_counts


def fit_proportions(
    log_likelihoods: np.ndarray, segment_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return the mixture proportions, shape (languages, texts), and each text's final log-likelihood."""
    starts = lengths_to_offsets(segment_counts)[:-1]
    max_log_likelihoods = log_likelihoods.max(axis=0)
    scaled_likelihoods = np.exp(np.maximum(log_likelihoods - max_log_likelihoods, -50))
    proportions = np.full(
        (len(log_likelihoods), len(segment_counts)), 1 / len(log_likelihoods)
    )
    for _ in range(_EM_STEPS):
        joint = scaled_likelihoods * np.repeat(proportions, segment_counts, axis=1)
        proportions = (
            np.add.reduceat(joint / joint.sum(axis=0), starts, axis=1) / segment_counts
        )
    marginal = (
        scaled_likelihoods * np.repeat(proportions, segment_counts, axis=1)
    ).sum(axis=0)
    return proportions, np.add.reduceat(np.log(marginal) + max_log_likelihoods, starts)


def select_mixtures(
    log_likelihoods: np.ndarray, segment_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Select each text's languages by penalized likelihood and return their proportions, shape (languages, texts).

    Forward selection starts from the most likely language and tries the others by their proportion in the full mixture.
    """
    offsets = lengths_to_offsets(segment_counts)
    totals = np.add.reduceat(log_likelihoods, offsets[:-1], axis=1)
    active_texts = np.arange(len(segment_counts))
    best_log_likelihood = totals.max(axis=0)
    best_proportions = np.zeros_like(totals)
    best_proportions[totals.argmax(axis=0), active_texts] = 1
    ranking = np.argsort(
        -(fit_proportions(log_likelihoods, segment_counts)[0] + 2 * best_proportions),
        axis=0,
        kind="stable",
    )
    for n_languages in range(2, len(log_likelihoods) + 1):
        if not len(active_texts):
            break
        candidates = ranking[:n_languages, active_texts]
        n_segments = segment_counts[active_texts]
        candidate_log_likelihoods = log_likelihoods[
            np.repeat(candidates, n_segments, axis=1),
            concat_ranges(offsets[active_texts], n_segments),
        ]
        proportions, new_log_likelihood = fit_proportions(
            candidate_log_likelihoods, n_segments
        )
        is_improved = (
            new_log_likelihood - best_log_likelihood > penalty + np.log(n_segments) / 2
        )
        active_texts = active_texts[is_improved]
        best_log_likelihood = new_log_likelihood[is_improved]
        best_proportions[candidates[:, is_improved], active_texts] = proportions[
            :, is_improved
        ]
    return best_proportions


def fit_language_identifier(
    train_df: DataFrame, max_languages: int = 256
) -> LanguageMixture:
    """Fit a model on the n-gram counts of all rows (``text``, ``lang``) with a label and at least one letter.

    Only the top ``max_languages`` by row count are used. The model takes 256 KB per language regardless of corpus size.
    """
    labeled_df = train_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).filter(F.col("lang").isNotNull())
    top_languages = (
        labeled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_languages)
    )
    languages = sorted(row["lang"] for row in top_languages)
    folding_table = case_folding_table(str.isalpha)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
        for batch in slice_batches(batches, "text"):
            lang_indices = pc.index_in(
                batch["lang"], pa.array(languages, batch["lang"].type)
            )
            for lang_idx in lang_indices.unique().drop_null().to_pylist():
                codes, _ = code_points(
                    decode_strings(
                        batch["text"].filter(pc.equal(lang_indices, lang_idx))
                    )
                )
                for buckets in _ngram_buckets(fold(codes, folding_table)):
                    counts_by_lang[lang_idx] += np.bincount(
                        buckets, minlength=_NUM_BUCKETS
                    )
        for lang_idx, bucket_counts in counts_by_lang.items():
            seen_buckets = np.flatnonzero(bucket_counts[1:]) + 1
            yield pa.record_batch(
                {
                    "language": np.full(len(seen_buckets), lang_idx),
                    "bucket": seen_buckets,
                    "n": bucket_counts[seen_buckets],
                }
            )

    partial_counts_df = labeled_df.mapInArrow(
        count_ngrams, "language bigint, bucket bigint, n bigint"
    )
    totals = (
        partial_counts_df.groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((_NUM_BUCKETS, len(languages)), np.float32)
    counts[totals["bucket"].to_numpy(), totals["language"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    has_ngrams = counts.any(axis=0)
    fitted_languages = tuple(
        language for language, has_text in zip(languages, has_ngrams) if has_text
    )
    return LanguageMixture(
        fitted_languages, _log_probabilities(counts[:, has_ngrams]), folding_table
    )


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return log-probabilities smoothed with the uniform distribution, so that unseen n-grams favor no language."""
    log_probs = np.log(
        (1 - _SMOOTHING) * counts / counts.sum(axis=0, dtype=np.float64)
        + _SMOOTHING / _NUM_BUCKETS
    )
    log_probs[0] = 0
    return np.ascontiguousarray(log_probs, np.float32)
