"""A small character tagger: a bidirectional LSTM with a CRF on top, in numpy.

Characters are reduced to a few kinds (a digit, a small letter, a space, single
punctuation marks). An LSTM reads them from either side, and the CRF picks the
sequence of tags that fits best as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MARKS = " \n@.-+()_%:/=\"',;#"
KINDS = len(_MARKS) + 5


def _ascii_kinds() -> np.ndarray:
    table = np.full(128, len(_MARKS), np.int64)
    for i, mark in enumerate(_MARKS):
        table[ord(mark)] = i
    for first, last, kind in (("0", "9", 1), ("a", "z", 2), ("A", "Z", 3)):
        table[ord(first) : ord(last) + 1] = len(_MARKS) + kind
    return table


_ASCII = _ascii_kinds()


def character_kinds(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, _ASCII[np.minimum(points, 127)], KINDS - 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


@dataclass
class Lstm:
    """One direction; gates lie side by side: input, forget, output, new value."""

    reads: np.ndarray
    recurs: np.ndarray

    def run(self, kinds: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Hidden states for ``kinds`` (time first), and what the backward pass needs."""
        steps, n = kinds.shape
        size = len(self.recurs)
        hidden = np.zeros((steps + 1, n, size), np.float32)
        cells = np.zeros((steps + 1, n, size), np.float32)
        gates = np.empty((steps, n, 4 * size), np.float32)
        for t in range(steps):
            z = self.reads[kinds[t]] + hidden[t] @ self.recurs
            z[:, : 3 * size] = _sigmoid(z[:, : 3 * size])
            z[:, 3 * size :] = np.tanh(z[:, 3 * size :])
            i, f, o, g = np.split(z, 4, axis=1)
            cells[t + 1] = f * cells[t] + i * g
            hidden[t + 1] = o * np.tanh(cells[t + 1])
            gates[t] = z
        return hidden[1:], (kinds, hidden, cells, gates)

    def gradients(self, slope: np.ndarray, kept: tuple) -> list[np.ndarray]:
        """Gradients of ``reads`` and ``recurs`` for the slope at each hidden state."""
        kinds, hidden, cells, gates = kept
        reads, recurs = np.zeros_like(self.reads), np.zeros_like(self.recurs)
        later_hidden = np.zeros_like(hidden[0])
        later_cell = np.zeros_like(hidden[0])
        for t in range(len(kinds) - 1, -1, -1):
            i, f, o, g = np.split(gates[t], 4, axis=1)
            tanh_cell = np.tanh(cells[t + 1])
            h = slope[t] + later_hidden
            c = h * o * (1 - tanh_cell**2) + later_cell
            z = np.concatenate(
                [c * g * i * (1 - i), c * cells[t] * f * (1 - f), h * tanh_cell * o * (1 - o), c * i * (1 - g * g)], 1
            )
            reads += (np.arange(KINDS)[:, None] == kinds[t]).astype(np.float32) @ z
            recurs += hidden[t].T @ z
            later_hidden, later_cell = z @ self.recurs.T, c * f
        return [reads, recurs]


@dataclass
class CharTagger:
    """Both LSTMs, the output layer and the scores of following tags."""

    forward: Lstm
    backward: Lstm
    output: np.ndarray
    follows: np.ndarray

    @classmethod
    def new(cls, tags: int, hidden: int = 16, seed: int = 5) -> CharTagger:
        random = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return random.normal(0, 0.2, shape).astype(np.float32)

        directions = []
        for _ in range(2):
            reads = weights(KINDS, 4 * hidden)
            reads[:, hidden : 2 * hidden] += 1  # remember at first
            directions.append(Lstm(reads, weights(hidden, 4 * hidden)))
        return cls(*directions, weights(2 * hidden + 1, tags), weights(tags, tags))

    def _emissions(self, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple, tuple]:
        ahead, kept_ahead = self.forward.run(kinds)
        back, kept_back = self.backward.run(kinds[::-1])
        states = np.concatenate([ahead, back[::-1], np.ones((*kinds.shape, 1), np.float32)], axis=2)
        return states @ self.output, states, kept_ahead, kept_back

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The best tags for windows of character kinds (one window per row)."""
        emissions = self._emissions(windows.T)[0]
        best, came = emissions[0], []
        for emission in emissions[1:]:
            paths = best[:, :, None] + self.follows
            came.append(paths.argmax(1))
            best = paths.max(1) + emission
        tags = [best.argmax(1)]
        rows = np.arange(len(windows))
        for step in reversed(came):
            tags.append(step[rows, tags[-1]])
        return np.array(tags[::-1]).T

    def _paths(self, emissions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log sums over all tag sequences: up to each tag, from each tag on, and in total."""
        ahead, back = np.empty_like(emissions), np.zeros_like(emissions)
        ahead[0] = emissions[0]
        for t in range(1, len(emissions)):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + self.follows, 1) + emissions[t]
        for t in range(len(emissions) - 2, -1, -1):
            back[t] = _log_sum(self.follows + (emissions[t + 1] + back[t + 1])[:, None], 2)
        return ahead, back, _log_sum(ahead[-1], 1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """How likely each tag is at each character: window, character, tag."""
        ahead, back, total = self._paths(self._emissions(windows.T)[0])
        return np.exp(ahead + back - total[:, None]).transpose(1, 0, 2)

    def _step(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss per window and its gradients."""
        kinds, true = windows.T, tags.T
        emissions, states, kept_ahead, kept_back = self._emissions(kinds)
        _, n, count = emissions.shape
        ahead, back, total = self._paths(emissions)
        slope = np.exp(ahead + back - total[:, None])
        right = np.eye(count, dtype=np.float32)[true]
        pairs = np.exp(
            ahead[:-1, :, :, None] + self.follows + (emissions[1:] + back[1:])[:, :, None] - total[:, None, None]
        ).sum((0, 1))
        np.subtract.at(pairs, (true[:-1].ravel(), true[1:].ravel()), 1)
        score = (emissions * right).sum() + self.follows[true[:-1], true[1:]].sum()
        slope = (slope - right) / n
        inner = slope @ self.output.T
        size = len(self.forward.recurs)
        gradients = [
            *self.forward.gradients(inner[:, :, :size], kept_ahead),
            *self.backward.gradients(inner[::-1, :, size : 2 * size], kept_back),
            np.einsum("tni,tnk->ik", states, slope, optimize=True),
            pairs / n,
        ]
        return float((total.sum() - score) / n), gradients

    def fit(self, windows: np.ndarray, tags: np.ndarray, rounds: int, batch: int = 64, rate: float = 0.01, seed: int = 5) -> list[float]:
        """Train on windows with known tags; returns the mean loss of each round."""
        values = [self.forward.reads, self.forward.recurs, self.backward.reads, self.backward.recurs, self.output, self.follows]
        mean, spread = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        random, losses, step = np.random.default_rng(seed), [], 0
        steps = rounds * -(-len(windows) // batch)
        for _ in range(rounds):
            order, loss = random.permutation(len(windows)), 0.0
            for low in range(0, len(order), batch):
                rows = order[low : low + batch]
                part, gradients = self._step(windows[rows], tags[rows])
                loss += part * len(rows)
                length = np.sqrt(sum(float((g * g).sum()) for g in gradients))
                step += 1
                for v, g, m, s in zip(values, gradients, mean, spread):
                    g = g * min(1.0, 5 / (length + 1e-9))
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
                    v -= pace * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
            losses.append(loss / max(len(order), 1))
        return losses
