"""Main text of web pages: a linear-chain conditional random field over the leaf blocks."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlint.llm.dom_blocks import Block, blocks
from ledgerlint.llm.shared import map_texts

#: Fewest training blocks that a feature must occur in.
SUPPORT = 3


def features(block: Block) -> set[str]:
    """What the model sees of a block: the tags and names around it, and the shape of its text."""
    text = block.text
    words = text.count(" ") + 1
    return {
        "any", *(f"in {t}" for t in block.tags), *(f"named {n}" for n in block.names), f"tag {block.tags[-1] if block.tags else ''}",
        f"words {min(words, 256).bit_length()}", f"links {4 * block.linked // max(1, len(text))}",
        f"sentence {text[-1] in '.!?:»”'}", f"stops {min(3, sum(map(text.count, '.!?')))}"}


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass(frozen=True)
class MainTextModel:
    """Weights of each feature, and of steps between neighbouring blocks, for the labels other (0) and main (1)."""

    weights: dict[str, tuple[float, float]]
    steps: tuple[tuple[float, float], tuple[float, float]]

    def labels(self, page: list[Block]) -> list[int]:
        """The likeliest labels of a page's blocks, by Viterbi decoding."""
        if not page:
            return []
        (stay0, to1), (to0, stay1) = self.steps
        scores, back = None, []
        for block in page:
            found = [self.weights[f] for f in sorted(features(block)) if f in self.weights]
            own0, own1 = sum(w[0] for w in found), sum(w[1] for w in found)
            if scores is None:
                scores = own0, own1
                continue
            zero, one = (scores[0] + stay0, scores[1] + to0), (scores[0] + to1, scores[1] + stay1)
            back.append((int(zero[1] > zero[0]), int(one[1] > one[0])))
            scores = max(zero) + own0, max(one) + own1
        path = [int(scores[1] > scores[0])]
        for step in reversed(back):
            path.append(step[path[-1]])
        return path[::-1]

    def text(self, html: str | None) -> str:
        """The main text of a page, a line for each block."""
        page = blocks(html or "")
        return "\n".join(b.text for b, label in zip(page, self.labels(page)) if label)


def fit_main_text(pages: list[str], rounds: int = 150, decay: float = 1e-3) -> MainTextModel:
    """Fit a model on pages whose elements carry ``data-label`` (``main`` or another value).

    The conditional likelihood of the labels is maximised by Adam; the forward
    and backward sums run over all pages at once.
    """
    parsed = [p for p in map(blocks, pages) if p]
    seen = Counter(f for page in parsed for b in page for f in features(b))
    names = sorted(f for f, n in seen.items() if n >= SUPPORT)
    column = {f: k for k, f in enumerate(names)}
    n, longest = len(parsed), max(map(len, parsed))
    x = np.zeros((n, longest, len(names)), np.float32)
    y, real = np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, page in enumerate(parsed):
        for t, block in enumerate(page):
            x[i, t, [column[f] for f in features(block) if f in column]] = 1
            y[i, t], real[i, t] = block.label == "main", True
    flat, truth = x.reshape(-1, len(names)), np.eye(2)[y] * real[..., None]
    pair = real[:, 1:] & real[:, :-1]
    steps_seen = np.array([[(pair & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    w = np.zeros(2 * len(names) + 4)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for k in range(1, rounds + 1):
        own, steps = (flat @ w[:-4].reshape(-1, 2)).reshape(n, longest, 2), w[-4:].reshape(2, 2)
        forward, backward = own.copy(), np.zeros_like(own)
        for t in range(1, longest):
            ahead = own[:, t] + _log_sum(forward[:, t - 1, :, None] + steps, 1)
            forward[:, t] = np.where(real[:, t, None], ahead, forward[:, t - 1])  # past the end the sum is carried on
        for t in range(longest - 2, -1, -1):
            behind = _log_sum(steps + (own[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1, None], behind, 0)
        total = _log_sum(forward[:, -1], 1)
        share = np.exp(forward + backward - total[:, None, None]) * real[..., None]
        both = np.exp(forward[:, :-1, :, None] + steps + (own + backward)[:, 1:, None, :] - total[:, None, None, None]) * pair[..., None, None]
        slope = np.concatenate([(flat.T @ (share - truth).reshape(-1, 2)).ravel(), (both.sum((0, 1)) - steps_seen).ravel()]) / n + decay * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    pairs = w[:-4].reshape(-1, 2).tolist()
    return MainTextModel({f: tuple(v) for f, v in zip(names, pairs)}, tuple(map(tuple, w[-4:].reshape(2, 2).tolist())))


def extract_main_text(pages: DataFrame, model: MainTextModel, html_column: str = "html", carry: list[str] | None = None) -> DataFrame:
    """``pages`` with ``main_text``, the article on each page.

    Whole pages are read; a null page counts as empty, and a page without main
    text has the empty string. Blocks are kept or left out whole, in page order,
    a line each. ``carry`` names the columns to return beside it (default all
    but an old ``main_text``).
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def start():
        return lambda texts: [pa.array([shared.value.text(t.as_py()) for t in texts], pa.string())]

    return map_texts(pages, html_column, "main_text string", start, carry)
