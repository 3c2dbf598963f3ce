"""A character tagger: a bidirectional LSTM whose scores feed a conditional random field, in numpy.

Both directions run as one stacked matrix product.  Inputs are character
numbers, so their part of the gates is a table lookup.  Training and scoring
take equally long windows with a mask for their unused ends.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

FORBIDDEN = -1e4


@dataclass
class Tagger:
    """The weights: gates by direction and character, gates by direction and state, scores by state, bias, transitions.

    ``follows[a, b]`` scores tag b after tag a; ``begins`` scores the first tag.
    """

    inputs: np.ndarray
    states: np.ndarray
    scores: np.ndarray
    bias: np.ndarray
    follows: np.ndarray
    begins: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]

    def tag(self, characters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The best tags of each window (row) of character numbers; places beyond a window's length are undefined."""
        if not len(characters):
            return np.zeros_like(characters)
        emitted = self._emitted(*_run(self, characters, lengths)[:1])
        best, came = self.begins + emitted[0], []
        for t in range(1, len(emitted)):
            paths = best[:, :, None] + self.follows
            inside = (t < lengths)[:, None]
            came.append(np.where(inside, paths.argmax(1), np.arange(best.shape[1])))
            best = np.where(inside, paths.max(1) + emitted[t], best)
        tags = [best.argmax(1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(step)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def _emitted(self, hidden: np.ndarray) -> np.ndarray:
        """Scores by place, window and tag from the states of both directions."""
        return hidden[0] @ self.scores[0] + hidden[1] @ self.scores[1] + self.bias


def _backwards(characters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each window the places from its end to its start, then those beyond its end."""
    place = np.arange(characters.shape[1])
    return np.where(place < lengths[:, None], lengths[:, None] - 1 - place, place)


def _run(model: Tagger, characters: np.ndarray, lengths: np.ndarray):
    """States by direction, place, window and unit in reading order, and what the way back needs."""
    order = _backwards(characters, lengths)
    rows = np.arange(len(characters))[:, None]
    read = np.stack([characters, characters[rows, order]])
    size = model.states.shape[1]
    gates = np.empty((characters.shape[1], 2, len(characters), 4 * size), np.float32)
    cells, states = np.zeros((2, *gates.shape[:3], size), np.float32)
    state = cell = np.zeros((2, len(characters), size), np.float32)
    for t in range(len(gates)):
        gate = model.inputs[[[0], [1]], read[..., t]] + state @ model.states
        np.tanh(gate, out=gate)
        gate[..., size:] = 0.5 * gate[..., size:] + 0.5  # the last three are sigmoids of twice the sum
        new, keep, let, show = np.split(gate, 4, axis=-1)
        cell = keep * cell + let * new
        state = show * np.tanh(cell)
        gates[t], cells[t], states[t] = gate, cell, state
    hidden = np.stack([states[:, 0], states[:, 1][order.T, rows.T]])
    return hidden, read, order, gates, cells, states


def _gradients(model: Tagger, characters: np.ndarray, lengths: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """The mean negative log likelihood a character of the right tags, and its gradient for each array of the model."""
    hidden, read, order, gates, cells, states = _run(model, characters, lengths)
    emitted = model._emitted(hidden)
    steps, rows, kinds = emitted.shape
    inside = (np.arange(steps)[:, None] < lengths)[:, :, None]
    likely, follow = np.exp(emitted - emitted.max(2, keepdims=True)), np.exp(model.follows)
    ahead, behind = np.empty_like(likely), np.ones_like(likely)
    ahead[0] = np.exp(model.begins) * likely[0]
    scale = np.ones((steps, rows, 1), np.float32)
    for t in range(steps):
        if t:
            ahead[t] = np.where(inside[t], (ahead[t - 1] @ follow) * likely[t], ahead[t - 1])
        scale[t] = ahead[t].sum(1, keepdims=True)
        ahead[t] /= scale[t]
    for t in range(steps - 2, -1, -1):
        back = (behind[t + 1] * likely[t + 1]) @ follow.T / scale[t + 1]
        behind[t] = np.where(inside[t + 1], back, behind[t + 1])
    share = ahead * behind
    share /= share.sum(2, keepdims=True)
    right = np.eye(kinds, dtype=np.float32)[tags.T]
    total = float(lengths.sum())
    loss = (np.log(scale) * inside).sum() + (emitted.max(2, keepdims=True) * inside).sum() - (emitted * right * inside).sum()
    loss -= model.begins[tags[:, 0]].sum() + (model.follows[tags[:, :-1], tags[:, 1:]] * inside[1:, :, 0].T).sum()
    error = (share - right) * inside / total
    pairs = np.einsum("tri,trj->ij", ahead[:-1], behind[1:] * likely[1:] / scale[1:] * inside[1:]) * follow
    pairs -= np.einsum("tri,trj->ij", right[:-1], right[1:] * inside[1:])
    d_scores = np.einsum("dtrh,trk->dhk", hidden, error, optimize=True)
    d_hidden = np.einsum("trk,dhk->dtrh", error, model.scores, optimize=True)
    d_hidden[1] = d_hidden[1][order.T, np.arange(rows)]
    d_inputs, d_states = np.zeros_like(model.inputs), np.zeros_like(model.states)
    size = model.states.shape[1]
    d_state = d_cell = np.zeros((2, rows, size), np.float32)
    d_gates = np.empty_like(gates)
    for t in range(steps - 1, -1, -1):
        new, keep, let, show = np.split(gates[t], 4, axis=-1)
        bent = np.tanh(cells[t])
        d_state = d_state + d_hidden[:, t]
        d_cell = d_cell + d_state * show * (1 - bent**2)
        before = cells[t - 1] if t else 0
        halves = np.concatenate([d_cell * before * keep * (1 - keep), d_cell * new * let * (1 - let), d_state * bent * show * (1 - show)], axis=-1)
        d_gates[t, ..., :size], d_gates[t, ..., size:] = d_cell * let * (1 - new**2), 2 * halves
        d_state, d_cell = d_gates[t] @ model.states.transpose(0, 2, 1), d_cell * keep
    for d in (0, 1):
        seen = np.eye(d_inputs.shape[1], dtype=np.float32)[read[d].T.ravel()]
        d_inputs[d] = seen.T @ d_gates[:, d].reshape(len(seen), -1)
        d_states[d] = np.tensordot(states[:-1, d], d_gates[1:, d], ([0, 1], [0, 1]))
    return loss / total, [d_inputs, d_states, d_scores, error.sum((0, 1)), pairs / total, (share[0] - right[0]).sum(0) / total]


def fit_tagger(
    characters: np.ndarray, lengths: np.ndarray, tags: np.ndarray, alphabet: int, allowed: np.ndarray,
    size: int = 32, steps: int = 450, rows: int = 64, rate: float = 0.015, seed: int = 1,
) -> Tagger:
    """Fit to windows of character numbers below ``alphabet`` and their tags, by Adam on random batches.

    ``allowed[a, b]`` says whether tag b may follow tag a; a window may begin with any tag.
    """
    rng = np.random.default_rng(seed)
    kinds = len(allowed)

    def drawn(*shape, spread):
        return rng.normal(0, spread, shape).astype(np.float32)

    barred = np.where(allowed, 0, FORBIDDEN).astype(np.float32)
    model = Tagger(
        drawn(2, alphabet, 4 * size, spread=0.3), drawn(2, size, 4 * size, spread=size**-0.5 / 2), drawn(2, size, kinds, spread=0.1),
        np.zeros(kinds, np.float32), barred, np.zeros(kinds, np.float32),
    )
    model.inputs[..., size : 2 * size] += 0.5  # remember by default
    means, squares = ([np.zeros_like(a) for a in model.arrays()] for _ in "ab")
    for step in range(1, steps + 1 if len(characters) else 1):
        some = rng.integers(0, len(characters), rows)
        width = lengths[some].max()
        _, slopes = _gradients(model, characters[some, :width], lengths[some], tags[some, :width])
        norm = np.sqrt(sum(float((g**2).sum()) for g in slopes))
        pace = rate * min(1, 4 * (1 - step / (steps + 1))) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for array, slope, mean, square in zip(model.arrays(), slopes, means, squares, strict=True):
            slope = slope / max(1, norm)
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            array -= (pace * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
    return model
