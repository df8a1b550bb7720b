"""A gated recurrent language model in numpy, with a class-factored output.

The state of a gated unit reads one symbol after the other.  The next symbol's
class comes from one softmax over the classes, its place in the class from a
second softmax over that class's members.  Training cuts backpropagation after
``WINDOW`` symbols but carries the state on; scoring carries it through whole
documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 16
WINDOW = 16
LANES = 512
RATE = 0.08
#: Symbols whose probabilities are computed at once.
SCORED_AT_ONCE = 16_384


@dataclass
class Shape:
    """Symbols 0 to ``members`` - 1 have a place in a class; each further one is a class of its own.

    ``edges`` are the first members of the classes, followed by ``members``.
    One more input symbol stands for the start of a document.
    """

    edges: np.ndarray
    single: int

    @property
    def members(self) -> int:
        return int(self.edges[-1])

    @property
    def classes(self) -> int:
        return len(self.edges) - 1 + self.single

    @property
    def start(self) -> int:
        return self.members + self.single

    def class_of(self, symbols: np.ndarray) -> np.ndarray:
        own = np.searchsorted(self.edges, symbols, side="right") - 1
        return np.where(symbols < self.members, own, symbols - self.members + len(self.edges) - 1)


def new_weights(shape: Shape, counts: np.ndarray, seed: int = 1) -> dict[str, np.ndarray]:
    """Weights whose output is the symbols' shares in ``counts``, whatever was read."""
    rng = np.random.default_rng(seed)
    draw = lambda *size: (rng.standard_normal(size) * 0.1).astype(np.float32)
    by_class = np.bincount(shape.class_of(np.arange(shape.start)), counts, shape.classes)
    return {
        "input": draw(shape.start + 1, 3 * HIDDEN) * 3,
        "state": draw(HIDDEN, 3 * HIDDEN) * 2,
        "class": draw(HIDDEN, shape.classes) * 0.1,
        "class_bias": np.log(by_class + 0.5).astype(np.float32),
        "member": draw(HIDDEN, shape.members) * 0.1,
        "member_bias": np.log(counts[: shape.members] + 0.5).astype(np.float32),
    }


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read_symbol(w: dict[str, np.ndarray], gates: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state, and what backpropagation needs of this step."""
    from_state = h @ w["state"]
    both = sigmoid(gates[:, : 2 * HIDDEN] + from_state[:, : 2 * HIDDEN])
    z, r = both[:, :HIDDEN], both[:, HIDDEN:]
    new = np.tanh(gates[:, 2 * HIDDEN :] + r * from_state[:, 2 * HIDDEN :])
    return new + z * (h - new), z, r, new, from_state[:, 2 * HIDDEN :]


def choose(x: np.ndarray, chosen: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of one column in each row of a softmax over ``x``, and its slope in ``x`` (which is overwritten)."""
    rows = np.arange(len(x))
    x -= x.max(axis=1, keepdims=True)
    own = x[rows, chosen]
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], x.dtype)
    if learn:
        x /= -total[:, None]
        x[rows, chosen] += 1
    return own - np.log(total), x if learn else None


def log_likelihood(w: dict[str, np.ndarray], shape: Shape, h: np.ndarray, symbols: np.ndarray, gradient: dict[str, np.ndarray] | None = None):
    """Natural log probability of each symbol after its state; with ``gradient``, also its slope in the state."""
    classes, learn, slope = shape.class_of(symbols), gradient is not None, None
    out, error = choose(h @ w["class"] + w["class_bias"], classes, learn)
    if learn:
        gradient["class"], gradient["class_bias"] = h.T @ error, error.sum(axis=0)
        slope = error @ w["class"].T
        gradient["member"], gradient["member_bias"] = np.zeros_like(w["member"]), np.zeros_like(w["member_bias"])
    order = np.argsort(classes, kind="stable")
    ends = np.searchsorted(classes[order], np.arange(len(shape.edges)))
    for k, (a, b) in enumerate(zip(shape.edges[:-1].tolist(), shape.edges[1:].tolist())):
        own = order[ends[k] : ends[k + 1]]
        if b - a < 2 or not len(own):
            continue
        state = h[own]
        found, error = choose(state @ w["member"][:, a:b] + w["member_bias"][a:b], symbols[own] - a, learn)
        out[own] += found
        if learn:
            gradient["member"][:, a:b], gradient["member_bias"][a:b] = state.T @ error, error.sum(axis=0)
            slope[own] += error @ w["member"][:, a:b].T
    return out, slope


def window_gradient(w: dict[str, np.ndarray], shape: Shape, inputs: np.ndarray, targets: np.ndarray, h: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, float]:
    """Slopes of the log likelihood of ``targets`` (time x lane), the last state, and the log likelihood."""
    steps, keep, states = [], (inputs != shape.start).astype(np.float32)[:, :, None], []
    gates = w["input"][inputs]
    for t in range(len(inputs)):
        before = h * keep[t]
        h, *rest = read_symbol(w, gates[t], before)
        steps.append((before, *rest))
        states.append(h)
    slopes: dict[str, np.ndarray] = {}
    total, slope = log_likelihood(w, shape, np.concatenate(states), targets.reshape(-1), slopes)
    slope = slope.reshape(len(inputs), -1, HIDDEN)
    d_gates, d_state, back = np.empty_like(gates), np.zeros_like(w["state"]), np.zeros_like(h)
    for t in reversed(range(len(inputs))):
        before, z, r, new, from_state = steps[t]
        dh = slope[t] + back
        d_new = dh * (1 - z) * (1 - new * new)
        d = d_gates[t]
        d[:, :HIDDEN], d[:, HIDDEN : 2 * HIDDEN], d[:, 2 * HIDDEN :] = dh * (before - new) * z * (1 - z), d_new * from_state * r * (1 - r), d_new
        through = d.copy()
        through[:, 2 * HIDDEN :] *= r
        d_state += before.T @ through
        back = (dh * z + through @ w["state"].T) * keep[t]
    slopes["state"] = d_state
    flat, order = inputs.reshape(-1), np.argsort(inputs, axis=None, kind="stable")
    starts = np.flatnonzero(np.diff(flat[order], prepend=-1))
    slopes["input"] = np.zeros_like(w["input"])
    slopes["input"][flat[order][starts]] = np.add.reduceat(d_gates.reshape(-1, 3 * HIDDEN)[order], starts)
    return slopes, h, float(total.sum())


def train(w: dict[str, np.ndarray], seen: dict[str, np.ndarray], shape: Shape, symbols: np.ndarray, end: int) -> float:
    """Learn from documents that follow each other, each closed by ``end``; changes ``w`` and the squared slopes ``seen``."""
    lanes = max(1, min(LANES, len(symbols) // WINDOW))
    length = -(-len(symbols) // lanes)
    # The last lane is filled up from the front.
    targets = np.resize(symbols, lanes * length).reshape(lanes, length).T
    inputs = np.vstack([np.full((1, lanes), shape.start), np.where(targets[:-1] == end, shape.start, targets[:-1])])
    h, total = np.zeros((lanes, HIDDEN), np.float32), 0.0
    for t in range(0, length, WINDOW):
        slopes, h, part = window_gradient(w, shape, inputs[t : t + WINDOW], targets[t : t + WINDOW], h)
        total += part
        for name, slope in slopes.items():
            slope /= targets[t : t + WINDOW].size
            seen[name] += slope * slope
            w[name] += RATE * slope / (np.sqrt(seen[name]) + 1e-6)
    return total


def score(w: dict[str, np.ndarray], shape: Shape, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log probability of every document, given as one run of symbols each.

    Documents are read side by side, the longest first, so those still open
    are always in front.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    out, h = np.zeros(len(lengths)), np.zeros((len(lengths), HIDDEN), np.float32)
    last = np.full(len(lengths), shape.start)
    states, targets, rows, waiting = [], [], [], 0
    longest = int(sizes.max(initial=0))
    for t in range(longest):
        n = int(np.searchsorted(-sizes, -t, side="left"))
        h = read_symbol(w, w["input"][last[:n]], h[:n])[0]
        last = symbols[starts[:n] + t]
        states.append(h)
        targets.append(last)
        rows.append(np.arange(n))
        waiting += n
        if waiting >= SCORED_AT_ONCE or t == longest - 1:
            found, _ = log_likelihood(w, shape, np.concatenate(states), np.concatenate(targets))
            out += np.bincount(np.concatenate(rows), found, len(out))
            states, targets, rows, waiting = [], [], [], 0
    back = np.empty_like(out)
    back[order] = out
    return back
