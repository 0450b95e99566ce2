"""Data-parallel execution of a deterministic transducer over chunked input.

A chunk's start state depends on all preceding input. Each chunk therefore gets a map from its
possible start states to the resulting end states, and a prefix scan composes these maps.
See Mytkowicz et al., "Data-Parallel Finite-State Machines" (ASPLOS 2014).
"""

from collections.abc import Callable

import numpy as np

# Vectorized transition function: (states, symbols) -> (next states, outputs).
StepFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

CHUNK_SYMBOLS = 48

# A run is one chunk evaluated from one start state, packed as (chunk index << 32) | state.
_NEXT_CHUNK = 1 << 32


def transduce(step: StepFn, symbols: np.ndarray) -> np.ndarray:
    """Return the output for each symbol, as if `symbols` were read sequentially from state 0."""
    chunks = np.pad(symbols, (0, -len(symbols) % CHUNK_SYMBOLS)).reshape(
        -1, CHUNK_SYMBOLS
    )
    if not len(chunks):
        return np.zeros(0, np.int16)
    successors, outputs = _state_maps(step, chunks)
    return outputs[_prefix_scan(successors, len(chunks))].ravel()[: len(symbols)]


def _state_maps(step: StepFn, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the successor index and the outputs of every candidate run.

    Each chunk is evaluated from state 0, then from every end state of the previous chunk, until
    no new runs appear. Transducers that synchronize quickly need about two runs per chunk,
    regardless of the number of states.
    """
    end = len(chunks) * _NEXT_CHUNK
    runs, next_runs, outputs = [], [], []
    frontier = np.arange(0, end, _NEXT_CHUNK)
    while len(frontier):
        chunk_idx, states = np.divmod(frontier, _NEXT_CHUNK)
        states = states.astype(np.int32)
        chunk_outputs = np.empty((CHUNK_SYMBOLS, len(chunk_idx)), np.int16)
        for position, column in enumerate(np.ascontiguousarray(chunks[chunk_idx].T)):
            states, chunk_outputs[position] = step(states, column)
        targets = (chunk_idx + 1) * _NEXT_CHUNK + states
        runs.append(frontier)
        next_runs.append(np.where(targets < end, targets, frontier))
        outputs.append(chunk_outputs.T)
        frontier = _missing(next_runs[-1], np.concatenate(runs))
    all_runs = np.concatenate(runs)
    order = np.argsort(all_runs, kind="stable")
    successors = order[np.searchsorted(all_runs[order], np.concatenate(next_runs))]
    return successors, np.concatenate(outputs)


def _missing(candidates: np.ndarray, visited: np.ndarray) -> np.ndarray:
    candidates = np.sort(candidates, kind="stable")
    candidates = candidates[np.diff(candidates, prepend=-1) > 0]
    return np.setdiff1d(candidates, visited, assume_unique=True)


def _prefix_scan(successors: np.ndarray, n_chunks: int) -> np.ndarray:
    """Find the run actually taken in each chunk, composing the state maps by pointer doubling."""
    path = np.zeros(1, np.intp)
    while len(path) < n_chunks:
        path = np.concatenate([path, successors[path]])
        successors = successors[successors]
    return path[:n_chunks]
