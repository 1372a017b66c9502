"""Score document quality with attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. Passages are encoded, gated attention learns a
weight for each, and a logistic output unit scores their weighted mean.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from hazeline.llm.learning import Weights, minimize_adam, sigmoid
from hazeline.llm.passages import NUM_FEATURES, PassageEncoder
from hazeline.llm.texts import annotate
from hazeline.workspace import materialize_to_parquet

QUALITY_THRESHOLD = 0.7

_HIDDEN, _ATTENTION = 24, 12
_STEPS = 1200
_BAGS_PER_STEP = 64
_RATE = 0.01
_DECAY = 0.3

# Prevents standardisation from amplifying low-variance features.
_MIN_STD = 0.1

# Scale of the Gaussian noise added to features in training, to avoid overfitting to spurious patterns in small samples.
_NOISE_SCALE = 0.4


class _Pooling(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


def initial_weights(rng: np.random.Generator, num_features: int) -> Weights:
    """Return small random initial weights for the passage encoder, attention and output layers."""
    layer_shapes = {
        "encoder": (num_features, _HIDDEN),
        "content": (_HIDDEN, _ATTENTION),
        "gate": (_HIDDEN, _ATTENTION),
        "attention": (_ATTENTION,),
        "output": (_HIDDEN,),
    }
    weights = {
        name: rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)
        for name, shape in layer_shapes.items()
    }
    return weights | {"encoder_bias": np.zeros(_HIDDEN), "output_bias": np.zeros(1)}


def pool(weights: Weights, passages: np.ndarray, bag_sizes: np.ndarray) -> _Pooling:
    """Run the forward pass over bags of ``bag_sizes`` passages each."""
    starts = lengths_to_offsets(bag_sizes)[:-1]
    bag_ids = parent_indices(bag_sizes)
    encoded = np.tanh(passages @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    energy = (content * gate) @ weights["attention"]
    attention = np.exp(energy - np.maximum.reduceat(energy, starts)[bag_ids])
    attention /= np.add.reduceat(attention, starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    return _Pooling(
        encoded,
        content,
        gate,
        attention,
        pooled,
        pooled @ weights["output"] + weights["output_bias"],
    )


def gradient(
    weights: Weights, passages: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss over the bags."""
    state = pool(weights, passages, bag_sizes)
    bag_ids = parent_indices(bag_sizes)
    d_logits = (sigmoid(state.logits) - labels) / len(labels)
    d_pooled = np.outer(d_logits, weights["output"])[bag_ids]
    d_energy = state.attention * np.vecdot(
        d_pooled, state.encoded - state.pooled[bag_ids]
    )
    d_gated = np.outer(d_energy, weights["attention"])
    d_content = d_gated * state.gate * (1 - state.content**2)
    d_gate = d_gated * state.content * state.gate * (1 - state.gate)
    d_encoded = (
        state.attention[:, None] * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_encoded *= 1 - state.encoded**2
    return {
        "encoder": passages.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": state.encoded.T @ d_content,
        "gate": state.encoded.T @ d_gate,
        "attention": d_energy @ (state.content * state.gate),
        "output": d_logits @ state.pooled,
        "output_bias": d_logits.sum(keepdims=True),
    }


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. If ``weights`` is None (no labelled training data), every text scores 1."""

    encoder: PassageEncoder
    weights: Weights | None

    def score(
        self, documents: DataFrame, keep: tuple[str, ...] = ("doc_id",)
    ) -> DataFrame:
        """Annotate each row with a ``score`` from 0 to 1, ``n_passages``, and the ``top_passage`` by attention weight.

        Only ``text`` is scored, and it is never truncated. A null or empty text is scored as one empty passage. Ties
        in attention weight go to the first passage. Duplicate rows get the same score, columns not in ``keep`` are
        dropped, and empty input produces empty output.
        """
        return annotate(
            documents,
            self._judge,
            "score double, n_passages bigint, top_passage bigint",
            keep,
        )

    def _judge(self, texts: list[str]) -> dict:
        passages, bag_sizes = self.encoder.encode(texts)
        if self.weights is None:
            return {
                "score": np.ones(len(texts)),
                "n_passages": bag_sizes,
                "top_passage": np.zeros_like(bag_sizes),
            }
        state = pool(self.weights, passages, bag_sizes)
        starts = lengths_to_offsets(bag_sizes)[:-1]
        # Round to remove floating-point differences that depend on the batch size.
        top_passages = (
            np.lexsort((-state.attention.round(12), parent_indices(bag_sizes)))[starts]
            - starts
        )
        return {
            "score": sigmoid(state.logits).round(9),
            "n_passages": bag_sizes,
            "top_passage": top_passages,
        }


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 100_000,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents (``doc_id``, ``text``) labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    The training set is a deterministic sample of at most ``max_documents`` whole documents and ``max_passages`` total
    passages. Null IDs and null labels are ignored, and multiple labels for the same ID are averaged.
    """
    encoder = PassageEncoder()
    bags = _sample_bags(documents, labels, encoder, max_documents, max_passages)
    if not bags:
        return QualityModel(encoder, None)
    passages = np.concatenate(
        [np.frombuffer(bag["passages"], np.float32) for bag in bags]
    ).reshape(-1, NUM_FEATURES)
    bag_sizes, bag_labels = (
        np.array([bag[name] for bag in bags]) for name in ("n_passages", "quality")
    )
    return QualityModel(
        encoder, _train(passages, bag_sizes, bag_labels, np.random.default_rng(seed))
    )


def _sample_bags(
    documents: DataFrame,
    labels: DataFrame,
    encoder: PassageEncoder,
    max_documents: int,
    max_passages: int,
) -> list:
    def encode_batch(texts: list[str]) -> dict:
        passages, bag_sizes = encoder.encode(texts)
        return {
            "passages": [
                bag.tobytes()
                for bag in np.split(passages, lengths_to_offsets(bag_sizes)[1:-1])
            ],
            "n_passages": bag_sizes,
        }

    def sample_by_hash(df: DataFrame) -> DataFrame:
        return df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)

    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    mean_labels = sample_by_hash(
        mean_labels.join(documents.select("doc_id").distinct(), "doc_id")
    )
    texts = documents.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(mean_labels), "doc_id"
    )
    texts = texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    bags = materialize_to_parquet(
        annotate(
            texts,
            encode_batch,
            "passages binary, n_passages bigint",
            ["doc_id", "quality"],
        )
    )

    skipped_ids, remaining_passages = [], max_passages
    for doc_id, bag_size in sample_by_hash(
        bags.select("doc_id", "n_passages")
    ).collect():
        if bag_size > remaining_passages:
            skipped_ids.append(doc_id)
        else:
            remaining_passages -= bag_size
    return sorted(
        bags.filter(~F.col("doc_id").isin(skipped_ids)).toLocalIterator(),
        key=lambda bag: bag["doc_id"],
    )


def _train(
    passages: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> Weights:
    mean = passages.mean(axis=0, dtype=np.float64)
    std = passages.std(axis=0) + _MIN_STD
    starts = lengths_to_offsets(bag_sizes)

    def compute_batch_gradient(weights: Weights) -> Weights:
        batch = rng.integers(0, len(bag_sizes), _BAGS_PER_STEP)
        standardised = (
            passages[concat_ranges(starts[batch], bag_sizes[batch])] - mean
        ) / std
        standardised += _NOISE_SCALE * rng.standard_normal(
            standardised.shape, np.float32
        )
        return gradient(weights, standardised, bag_sizes[batch], labels[batch])

    weights = minimize_adam(
        initial_weights(rng, NUM_FEATURES),
        compute_batch_gradient,
        _STEPS,
        _RATE,
        _DECAY,
    )
    # Fold the standardisation into the first layer so that inference can use raw features.
    weights["encoder"] /= std[:, None]
    weights["encoder_bias"] -= mean @ weights["encoder"]
    return weights
