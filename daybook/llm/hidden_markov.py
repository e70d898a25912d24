"""Hidden Markov model forward and backward recursions, vectorized across sequences.

Sequences are packed in time-major order, longest first, so one matrix product advances all active
sequences. Forward probabilities are normalized at every step, and the product of the scaling
factors is the exact likelihood regardless of sequence length.

For Baum-Welch, long sequences are split into chunks that are processed together. Each chunk is
first reduced to a transfer matrix from its starting state to the state after it. These matrices
propagate the forward and backward vectors across chunk boundaries, giving the counts of the full
sequence in bounded memory.

Based on Rabiner, "A tutorial on hidden Markov models" (1989).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from daybook.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges

CHUNK_TOKENS = 256

_CHUNKS_PER_BATCH = 1024


class HmmParams(NamedTuple):
    """HMM probabilities, or the expected counts used to estimate them.

    ``initial[i]`` corresponds to starting in state ``i``, ``transition[i, j]`` to moving from ``i``
    to ``j``, and ``emission[s, i]`` to emitting symbol ``s`` in state ``i``.
    """

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


class _TimeMajorBatch(NamedTuple):
    """Sequences packed by time step without padding: all first symbols, all second, and so on."""

    symbols: np.ndarray
    sequence: np.ndarray
    steps: list[slice]


def log10_likelihoods(
    params: HmmParams, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the log10 likelihood of each sequence, marginalized over all state paths."""
    batch = _to_time_major(symbols, offsets[:-1], np.diff(offsets))
    emissions = (
        params.emission.take(batch.symbols[step], axis=0).T for step in batch.steps
    )
    scales = np.empty(len(symbols))
    for step, (_, scale) in zip(
        batch.steps, _forward(params, params.initial[:, None], emissions)
    ):
        scales[step] = scale
    return np.bincount(batch.sequence, np.log10(scales), len(offsets) - 1)


def expected_counts(
    params: HmmParams,
    symbols: np.ndarray,
    offsets: np.ndarray,
    chunk_tokens: int = CHUNK_TOKENS,
) -> HmmParams:
    """Compute the expected initial-state, transition and emission counts (the E-step).

    Sequences must be non-empty. Each is processed in the precision of ``params``, and totals are
    accumulated in double precision. ``chunk_tokens`` affects the result only through rounding.
    """
    n_chunks = -(-np.diff(offsets) // chunk_tokens)
    seq_idx = segment_ids(n_chunks)
    chunk_idx = concat_ranges(0, n_chunks)
    starts = offsets[seq_idx] + chunk_idx * chunk_tokens
    lengths = np.minimum(offsets[seq_idx + 1] - starts, chunk_tokens)
    is_first = chunk_idx == 0
    is_last = chunk_idx == n_chunks[seq_idx] - 1

    split_chunks = np.flatnonzero(n_chunks[seq_idx] > 1)
    transfers = np.empty(
        (len(chunk_idx), *params.transition.shape), params.emission.dtype
    )
    for ids in _batch_chunks(split_chunks):
        transfers[ids] = _transfer_matrices(
            params, _to_time_major(symbols, starts[ids], lengths[ids])
        )
    priors, next_backward = _propagate_across_chunks(
        params.initial, transfers, n_chunks
    )

    totals = HmmParams(*(np.zeros(table.shape, order="F") for table in params))
    for ids in _batch_chunks(np.argsort(is_last, kind="stable")):
        batch = _to_time_major(symbols, starts[ids], lengths[ids])
        non_final = ids[~is_last[ids]]
        counts = _chunk_expected_counts(
            params, batch, priors[ids].T, next_backward[non_final].T, is_first[ids]
        )
        for total, increment in zip(totals, counts):
            total += increment
    return totals


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    return (
        np.array_split(chunks, max(len(chunks) // _CHUNKS_PER_BATCH, 1))
        if len(chunks)
        else []
    )


def _transfer_matrices(params: HmmParams, batch: _TimeMajorBatch) -> np.ndarray:
    """Return P(symbols, next state ``j`` | start state ``i``) per chunk, up to a scale factor."""
    n_states = len(params.initial)
    n_chunks = batch.steps[0].stop
    transfers = np.empty((n_chunks, n_states, n_states), params.emission.dtype)
    active = np.repeat(
        np.eye(n_states, dtype=transfers.dtype)[:, :, None], n_chunks, axis=2
    )
    next_step_sizes = [step.stop - step.start for step in batch.steps[1:]] + [0]
    for step, remaining in zip(batch.steps, next_step_sizes):
        emission = params.emission.take(batch.symbols[step], axis=0).T.copy()
        emission *= 1 / (active[0] * emission).sum(axis=0)
        active *= emission
        # One small matrix product per start state fits in the CPU cache; one large one would not.
        active = params.transition.T @ active
        transfers[batch.sequence[step][remaining:]] = active[
            :, :, remaining:
        ].transpose(2, 0, 1)
        active = active[:, :, :remaining]
    return transfers


def _propagate_across_chunks(
    initial: np.ndarray, transfers: np.ndarray, n_chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's start-state prior and the backward vector for the state after it."""

    def normalize(vectors: np.ndarray) -> np.ndarray:
        return vectors / vectors.sum(axis=1, keepdims=True)

    priors = np.tile(initial, (len(transfers), 1))
    offsets = lengths_to_offsets(n_chunks)
    next_backward = np.ones_like(priors)
    for step in range(1, n_chunks.max(initial=0)):
        fwd = offsets[:-1][n_chunks > step] + step - 1
        bwd = offsets[1:][n_chunks > step] - step
        priors[fwd + 1] = normalize(
            np.einsum("pi,pij->pj", priors[fwd], transfers[fwd])
        )
        next_backward[bwd - 1] = normalize(
            np.einsum("pij,pj->pi", transfers[bwd], next_backward[bwd])
        )
    return priors, next_backward


def _chunk_expected_counts(
    params: HmmParams,
    batch: _TimeMajorBatch,
    priors: np.ndarray,
    next_backward: np.ndarray,
    is_first: np.ndarray,
) -> HmmParams:
    """Compute expected counts. Chunks with ``next_backward`` must be full-length and come first."""
    n_states = len(params.initial)
    order = batch.sequence[batch.steps[0]]
    emissions = [
        params.emission.take(batch.symbols[step], axis=0).T.copy()
        for step in batch.steps
    ]
    forwards = list(_forward(params, priors[:, order], emissions))
    start_mask = is_first[order]
    last_forward = forwards[-1][0][:, : next_backward.shape[1]]
    next_backward = next_backward / (
        last_forward * (params.transition @ next_backward)
    ).sum(axis=0)

    posterior = np.empty((n_states, len(batch.symbols)))
    transition_sums = np.zeros((n_states, n_states))
    for step in reversed(batch.steps):
        (forward, scale), emission, remaining = (
            forwards.pop(),
            emissions.pop(),
            next_backward.shape[1],
        )
        transition_sums += (
            forward[:, :remaining].astype(float) @ next_backward.astype(float).T
        )
        backward = params.transition @ next_backward
        forward[:, :remaining] *= backward
        emission[:, :remaining] *= backward
        emission *= 1 / scale
        posterior[:, step], next_backward = forward, emission

    symbol_ids = batch.symbols.astype(np.intp)
    emission_counts = np.array(
        [
            np.bincount(symbol_ids, weights, len(params.emission))
            for weights in posterior
        ]
    )
    return HmmParams(
        posterior[:, : len(start_mask)] @ start_mask,
        transition_sums * params.transition,
        emission_counts.T,
    )


def _to_time_major(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> _TimeMajorBatch:
    step_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    seq_idx = np.argsort(-lengths, kind="stable").astype(np.int32)[
        concat_ranges(0, step_sizes)
    ]
    steps = [
        slice(start, end)
        for start, end in pairwise(lengths_to_offsets(step_sizes).tolist())
    ]
    return _TimeMajorBatch(
        symbols[starts[seq_idx] + segment_ids(step_sizes)], seq_idx, steps
    )


def _forward(
    params: HmmParams, priors: np.ndarray, emissions: Iterable[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the normalized forward probabilities and scaling factors for each time step.

    All matrices have one row per state and one column per active sequence. ``emissions`` provides
    the emission probabilities for each step.
    """
    for emission in emissions:
        forward = priors[:, : emission.shape[1]] * emission
        scale = forward.sum(axis=0)
        forward *= 1 / scale
        priors = params.transition.T @ forward
        yield forward, scale
