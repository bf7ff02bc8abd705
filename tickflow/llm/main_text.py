"""Main text of web pages, by a recurrent network that labels every text block.

A page is a sequence of text blocks. Each block is described by the elements
around it, hashed into one vector, and by its words, hashed into another. A
bidirectional LSTM in numpy reads the sequence from both ends, so a block is
judged by the whole page around it. The blocks labelled as main text, in page
order, are the result.

The network is trained on made-up pages of many layouts, which takes a few
seconds and depends on a seed alone.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import DataFrame

from tickflow.llm.html_blocks import text_blocks
from tickflow.llm.page_layouts import made_up_page
from tickflow.llm.tables import map_rows
from tickflow.llm.text_hashing import word_hashes

PATH_SIZE, WORD_SIZE, HIDDEN = 256, 16, 16
FEATURES = PATH_SIZE + WORD_SIZE + 2
_BLOCKS_AT_ONCE = 1 << 14
_SLOTS: dict[tuple[str, ...], np.ndarray] = {}


def _path_slots(path: tuple[str, ...]) -> np.ndarray:
    if path not in _SLOTS:
        if len(_SLOTS) > 10_000:
            _SLOTS.clear()
        _SLOTS[path] = np.array(sorted({zlib.crc32(name.encode()) % PATH_SIZE for name in path}), np.int64)
    return _SLOTS[path]


def block_features(blocks: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    """One row per block: hashed path, hashed words, length and link share."""
    rows = np.zeros((len(blocks), FEATURES), np.float32)
    counts = np.empty(len(blocks), np.int64)
    for k, (path, text, links) in enumerate(blocks):
        rows[k, _path_slots(path)] = 1
        counts[k] = text.count(" ") + 1
        rows[k, -1] = links
    words = word_hashes(" ".join(text for _, text, _ in blocks).encode(errors="replace"))
    counts = np.diff(np.minimum(np.concatenate(([0], np.cumsum(counts))), len(words)))
    of = np.repeat(np.arange(len(blocks)), counts)
    slots = (words[: len(of)] >> np.uint64(60)).astype(np.int64)
    signs = np.where(words[: len(of)] & np.uint64(1), 1.0, -1.0)
    sums = np.bincount(of * WORD_SIZE + slots, weights=signs, minlength=len(blocks) * WORD_SIZE).reshape(-1, WORD_SIZE)
    rows[:, PATH_SIZE:-2] = sums / np.sqrt(np.maximum(counts, 1))[:, None]
    rows[:, -2] = np.log1p(counts) / 5
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as one array (step, sequence, feature), and which entries are real."""
    longest = max(map(len, sequences))
    x = np.zeros((longest, len(sequences), sequences[0].shape[1]), np.float32)
    real = np.zeros((longest, len(sequences), 1), np.float32)
    for k, rows in enumerate(sequences):
        x[: len(rows), k] = rows
        real[: len(rows), k] = 1
    return x, real


class BlockLabeller:
    """A bidirectional LSTM with one logistic output per block."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.weights = {}
        for way in "fb":
            self.weights[way + "x"] = rng.normal(0, 0.1, (FEATURES, 4 * HIDDEN)).astype(np.float32)
            self.weights[way + "h"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
            self.weights[way + "b"] = np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)  # forget gates start open
        self.weights["out"] = rng.normal(0, 0.2, (2 * HIDDEN, 1)).astype(np.float32)
        self.weights["bias"] = np.zeros(1, np.float32)

    def _run(self, way: str, x: np.ndarray, real: np.ndarray, keep: bool):
        """States of one direction per step; with ``keep``, also what the backward pass needs."""
        inputs = x @ self.weights[way + "x"] + self.weights[way + "b"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, trace = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            z = inputs[t] + h @ self.weights[way + "h"]
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
            c_new = f * c + i * new
            shown = np.tanh(c_new)
            if keep:
                trace.append((t, h, c, i, f, o, new, shown))
            m = real[t]
            h, c = m * (o * shown) + (1 - m) * h, m * c_new + (1 - m) * c
            states[t] = h
        return states, trace

    def probabilities(self, x: np.ndarray, real: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._run(way, x, real, False)[0] for way in "fb"], axis=2)
        return _sigmoid(states @ self.weights["out"] + self.weights["bias"])[..., 0]

    def gradients(self, x: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over real blocks, by back-propagation through time."""
        runs = {way: self._run(way, x, real, True) for way in "fb"}
        states = np.concatenate([runs["f"][0], runs["b"][0]], axis=2)
        error = (_sigmoid(states @ self.weights["out"] + self.weights["bias"]) - labels[..., None]) * real / real.sum()
        found = {"out": np.einsum("tbh,tbo->ho", states, error), "bias": error.sum((0, 1))}
        back = error @ self.weights["out"].T
        for way, part in (("f", back[..., :HIDDEN]), ("b", back[..., HIDDEN:])):
            dz_all = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            dwh = np.zeros_like(self.weights[way + "h"])
            for t, h, c, i, f, o, new, shown in reversed(runs[way][1]):
                m = real[t]
                dh = dh + part[t]
                dh_new, dc_new = m * dh, m * dc
                dc_new = dc_new + dh_new * o * (1 - shown ** 2)
                dz = np.concatenate([dc_new * new * i * (1 - i), dc_new * c * f * (1 - f), dh_new * shown * o * (1 - o),
                                     dc_new * i * (1 - new ** 2)], axis=1)
                dwh += h.T @ dz
                dz_all[t] = dz
                dh, dc = dz @ self.weights[way + "h"].T + (1 - m) * dh, dc_new * f + (1 - m) * dc
            found |= {way + "x": np.einsum("tbf,tbz->fz", x, dz_all, optimize=True), way + "h": dwh, way + "b": dz_all.sum((0, 1))}
        return found


def train_labeller(pages: int = 3000, batch: int = 30, passes: int = 2, seed: int = 1) -> BlockLabeller:
    """Train on made-up pages of many layouts, with Adam."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(rng.choices(letters, k=rng.randint(1, 10))) for _ in range(5000)]
    examples = []
    for _ in range(pages):
        page, labels = made_up_page(rng, words)
        examples.append((block_features(text_blocks(page)), np.array(labels, np.float32)))
    model = BlockLabeller(seed)
    mean = {k: np.zeros_like(w) for k, w in model.weights.items()}
    square = {k: np.zeros_like(w) for k, w in model.weights.items()}
    step, steps = 0, passes * (pages // batch)
    for _ in range(passes):
        rng.shuffle(examples)
        for k in range(0, pages - batch + 1, batch):
            x, real = padded([rows for rows, _ in examples[k:k + batch]])
            labels, _ = padded([y[:, None] for _, y in examples[k:k + batch]])
            step += 1
            rate = 0.02 * (1 - step / (steps + 1))
            for name, g in model.gradients(x, real, labels[..., 0]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g * g
                model.weights[name] -= rate * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
    return model


def label_pages(model: BlockLabeller, pages: list[list]) -> list[np.ndarray]:
    """For each page's blocks, which are main text. Pages of like length are read together."""
    found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    order = sorted((k for k in range(len(pages)) if pages[k]), key=lambda k: len(pages[k]))
    while order:
        size = max(1, _BLOCKS_AT_ONCE // len(pages[order[-1]]))
        group, order = order[-size:], order[:-size]
        x, real = padded([block_features(pages[k]) for k in group])
        p = model.probabilities(x, real)
        for column, k in enumerate(group):
            found[k] = p[: len(pages[k]), column] >= 0.5
    return found


def extract_main_text(pages: DataFrame, model: BlockLabeller | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages (page_id, url, html)``.

    The text is that of the article, without menus, headers, footers, sidebars,
    notices, adverts, forms and reader comments: one line per block, in page
    order, with character references decoded. It is empty where there is none,
    as for null and empty pages. Repeated rows and rows with a null page_id or
    url give a row each. Without ``model`` a labeller is trained first.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train_labeller())

    def run(rows):
        held, size = [], 0

        def flush():
            blocks = [text_blocks(page or "") for _, _, page in held]
            for (page_id, url, _), own, main in zip(held, blocks, label_pages(shared.value, blocks)):
                text = "\n".join(block[1] for block, keep in zip(own, main) if keep)
                yield page_id, url, text, len(text)

        for row in rows:
            held.append(row)
            size += len(row[2] or "")
            if size > 1 << 21:
                yield from flush()
                held, size = [], 0
        yield from flush()

    return map_rows(pages.select("page_id", "url", "html"), run, "page_id long, url string, text string, n_chars long")
