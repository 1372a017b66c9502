"""A linear-chain conditional random field (CRF) for BIO tagging.

Emission scores have shape (time, tags, batch), and ``transitions[a, b]`` scores the transition from tag a to tag b.
Each text is implicitly preceded and followed by ``OUTSIDE_TAG``. Tag 2k + 1 begins a span of type k, and tag 2k + 2
continues it.
"""

import numpy as np

OUTSIDE_TAG = 0
FORBIDDEN_SCORE = -1e4


def forbidden_transitions(num_span_types: int) -> np.ndarray:
    """Build a transition matrix that allows an inside tag only after a begin or inside tag of the same type."""
    transitions = np.zeros((2 * num_span_types + 1, 2 * num_span_types + 1), np.float32)
    for inside in range(2, len(transitions), 2):
        transitions[:, inside] = FORBIDDEN_SCORE
        transitions[inside - 1 : inside + 1, inside] = 0
    return transitions


def nll_gradient(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute emission and transition gradients of the negative log-likelihood of ``tags``, using forward-backward."""
    num_steps, num_tags, batch_size = emissions.shape
    potentials = np.exp(
        np.maximum(emissions - emissions.max(axis=1, keepdims=True), -60),
        dtype=np.float64,
    )
    exp_transitions = np.exp(transitions, dtype=np.float64)
    boundary = np.zeros((1, num_tags, batch_size))
    boundary[0, OUTSIDE_TAG] = 1
    potentials = np.concatenate([potentials, boundary])

    alpha = np.empty_like(potentials)
    beta = np.empty_like(potentials)
    alpha[0], beta[-1] = boundary[0], boundary[0]
    for step in range(num_steps):
        forward = (exp_transitions.T @ alpha[step]) * potentials[step]
        backward = (exp_transitions @ beta[-1 - step]) * potentials[-2 - step]
        alpha[step + 1], beta[-2 - step] = forward / forward.sum(
            axis=0
        ), backward / backward.sum(axis=0)
    incoming = exp_transitions.T @ alpha
    beta /= (incoming * beta).sum(axis=1, keepdims=True)

    one_hot = np.concatenate(
        [boundary, tags[:, None] == np.arange(num_tags)[:, None], boundary]
    )
    expected_transitions = exp_transitions * (alpha @ beta.swapaxes(1, 2)).sum(axis=0)
    d_emissions = (incoming * beta - one_hot[1:])[:-1].astype(emissions.dtype)
    return d_emissions, expected_transitions - (
        one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)
    ).sum(axis=0)


def is_all_outside(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of sequences whose best path is guaranteed to be all ``OUTSIDE_TAG``, as no span scores higher.

    This runs the Viterbi recursion for one span of each type, and decodes most sequences at a fraction of the full cost.
    """
    begin = np.arange(1, len(transitions), 2)
    inside = np.arange(2, len(transitions), 2)
    rel_transitions = (transitions - transitions[OUTSIDE_TAG, OUTSIDE_TAG])[:, :, None]
    gains = emissions[:, 1:] - emissions[:, :1]
    begin_gains = gains[:, ::2]
    inside_gains = gains[:, 1::2]
    begin_gains += (rel_transitions[:, begin] - rel_transitions[:, :1]).max(
        axis=0
    ) + rel_transitions[begin, inside]
    inside_gains += rel_transitions[inside, inside]
    inside_gains[0] = FORBIDDEN_SCORE
    for step in range(1, len(emissions)):
        inside_gains[step] += np.maximum(begin_gains[step - 1], inside_gains[step - 1])
    single_step_gain = (
        begin_gains.max(axis=0)
        - rel_transitions[begin, inside]
        + rel_transitions[begin, OUTSIDE_TAG]
    )
    multi_step_gain = (
        inside_gains.max(axis=0)
        - rel_transitions[inside, inside]
        + rel_transitions[inside, OUTSIDE_TAG]
    )
    return np.maximum(single_step_gain, multi_step_gain).max(axis=0) <= 0


def decode_chains(
    emissions: np.ndarray, transitions: np.ndarray, is_chain_start: np.ndarray
) -> np.ndarray:
    """Viterbi-decode chains of consecutive sequences, delimited by ``is_chain_start``, into (time, batch) tags.

    Each sequence is reduced to its best score for every pair of boundary tags. One Viterbi pass per chain selects the
    boundary tags, and the sequences are then decoded in parallel. This is equivalent to decoding the chain as a whole.
    """
    num_steps, num_tags, batch_size = emissions.shape
    log_identity = np.where(np.eye(num_tags, dtype=bool), 0, -np.inf).astype(
        emissions.dtype
    )
    path_scores = np.repeat(log_identity[:, :, None], batch_size, axis=2)
    for step in emissions:
        path_scores = (path_scores[:, :, None] + transitions[:, :, None]).max(
            axis=1
        ) + step
    entry_tags, exit_tags = _decode_boundary_tags(
        np.moveaxis(path_scores, 2, 0), transitions, is_chain_start
    )

    best = log_identity[:, entry_tags]
    backpointers = np.empty(emissions.shape, np.int8)
    for step in range(num_steps):
        candidates = best[:, None] + transitions[:, :, None]
        backpointers[step], best = (
            candidates.argmax(axis=0),
            candidates.max(axis=0) + emissions[step],
        )
    tags = np.empty((num_steps, batch_size), np.int8)
    tags[-1] = exit_tags
    for step in range(num_steps - 1, 0, -1):
        tags[step - 1] = backpointers[step, tags[step], np.arange(batch_size)]
    return tags


def _decode_boundary_tags(
    path_scores: np.ndarray, transitions: np.ndarray, is_chain_start: np.ndarray
) -> np.ndarray:
    """Return the preceding tag and the final tag of each sequence on the best path through its chain."""
    boundary_tags = np.empty((2, len(path_scores)), np.int64)
    backpointers = np.empty(path_scores.shape[:2], np.int64)
    for chain in np.split(
        np.arange(len(path_scores)), np.flatnonzero(is_chain_start)[1:]
    ):
        best = np.where(np.arange(len(transitions)) == OUTSIDE_TAG, 0, -np.inf)
        for sequence in chain:
            candidates = best[:, None] + path_scores[sequence]
            backpointers[sequence], best = candidates.argmax(axis=0), candidates.max(
                axis=0
            )
        tag = (best + transitions[:, OUTSIDE_TAG]).argmax()
        for sequence in chain[::-1]:
            boundary_tags[:, sequence] = backpointers[sequence, tag], tag
            tag = backpointers[sequence, tag]
    return boundary_tags
