"""Toxicity scores by a bidirectional gated recurrent network over characters and words.

A word enters the network as the sum of three learned vectors: for the word,
for its first characters and for its last characters, each found by hash.  The
network reads windows of 32 words, 16 apart, in both directions, attention
pools its states, and a document scores as its most toxic window.  Training
(numpy, on the driver) uses a bounded sample of labelled documents and follows
the most toxic window of each; scoring runs on whole texts in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.words import byte_sums, fold, range_hashes, text_chunks, word_ranges

#: Documents of each class that training takes at most.
SAMPLE_PER_CLASS = 1200
STEPS, BATCH, RATE = 170, 128, 0.01

#: The threshold counts a clean document that scores as toxic as this many missed toxic ones.
CLEAN_WEIGHT = 10

BLOCK = 16  #: A window is two neighbouring blocks of words.
HIDDEN, INPUT = 8, 8
FIRST_BYTES, LAST_BYTES = 5, 4
TABLE_ROWS = {"word": 1 << 14, "head": 1 << 13, "tail": 1 << 12}
SCORE_BYTES, BLOCKS_AT_ONCE = 1 << 19, 2048


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table rows (3 x words) of all words, and for each text the index of its first word."""
    folded = fold(data)
    starts, ends, first = word_ranges(folded, offsets)
    sums = byte_sums(folded)
    parts = ((starts, ends), (starts, np.minimum(starts + FIRST_BYTES, ends)), (np.maximum(ends - LAST_BYTES, starts), ends))
    return np.stack([(range_hashes(folded, a, b, sums) % np.uint64(rows)).astype(np.int32)
                     for (a, b), rows in zip(parts, TABLE_ROWS.values())]), first


def blocks(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words stand when each text fills whole blocks and an empty block follows it.

    Returns the place of each word, the text of each block (-1 for the empty
    ones) and the number of words in each block.
    """
    n = np.diff(first)
    filled = -(-n // BLOCK)
    begin = np.concatenate([[0], np.cumsum(filled + 1)])
    place = np.arange(first[-1]) - np.repeat(first[:-1] - begin[:-1] * BLOCK, n)
    owner = np.repeat(np.arange(len(n)), filled + 1)
    owner[begin[1:] - 1] = -1
    return place, owner, np.bincount(place // BLOCK, minlength=begin[-1])


def initial(seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale=0.3: (rng.standard_normal(shape) * scale).astype(np.float32)
    return {**{k: draw(rows, INPUT, scale=0.03) for k, rows in TABLE_ROWS.items()},
            "in_f": draw(3 * HIDDEN, INPUT), "in_b": draw(3 * HIDDEN, INPUT),
            "bias_f": np.zeros((3 * HIDDEN, 1), np.float32), "bias_b": np.zeros((3 * HIDDEN, 1), np.float32),
            "rec_f": draw(3 * HIDDEN, HIDDEN), "rec_b": draw(3 * HIDDEN, HIDDEN),
            "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "shift": np.zeros(1, np.float32)}


def gru(x, recurrent: np.ndarray, order) -> tuple[list, list]:
    """States of one direction, by step; ``x(t)`` gives the inputs (3 hidden x windows) of step t."""
    states, kept, h = {}, {}, None
    for t in order:
        gate = x(t)
        h = np.zeros((HIDDEN, gate.shape[1]), np.float32) if h is None else h
        back = recurrent @ h
        zr = 0.5 + 0.5 * np.tanh(0.5 * (gate[: 2 * HIDDEN] + back[: 2 * HIDDEN]))
        z, r = zr[:HIDDEN], zr[HIDDEN:]
        new = np.tanh(gate[2 * HIDDEN :] + r * back[2 * HIDDEN :])
        kept[t] = (h, z, r, new, back[2 * HIDDEN :])
        h = new + z * (h - new)
        states[t] = h
    return [states[t] for t in sorted(states)], kept


def gru_gradient(d_states: np.ndarray, kept, recurrent: np.ndarray, order) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs (steps x 3 hidden x windows) and of the recurrent weights."""
    d_x, d_rec = np.zeros((len(d_states), 3 * HIDDEN, d_states.shape[2]), np.float32), np.zeros_like(recurrent)
    carry = 0
    for t in reversed(order):
        h, z, r, new, back = kept[t]
        d_h = d_states[t] + carry
        d_new = d_h * (1 - z) * (1 - new * new)
        d_z, d_r = d_h * (h - new) * z * (1 - z), d_new * back * r * (1 - r)
        d_back = np.concatenate([d_z, d_r, d_new * r])
        d_x[t] = np.concatenate([d_z, d_r, d_new])
        d_rec += d_back @ h.T
        carry = d_h * z + recurrent.T @ d_back
    return d_x, d_rec


def pool(states_f: list, states_b: list, filled: np.ndarray, model: dict) -> tuple[np.ndarray, tuple]:
    """Logits of windows: attention over the steps that hold words (``filled``: steps x windows)."""
    states = np.concatenate([np.stack(states_f), np.stack(states_b)], axis=1)
    weight = np.where(filled, np.exp(np.einsum("tkb,k->tb", states, model["attend"])), 0)
    weight /= np.maximum(weight.sum(axis=0), 1e-9)
    each = np.einsum("tkb,k->tb", states, model["out"])
    return (weight * each).sum(axis=0) + model["shift"], (states, weight, each)


def window_logits(x: np.ndarray, size: np.ndarray, model: dict) -> np.ndarray:
    """Logits of the windows that begin at each block but the last; x: 6 hidden x block x blocks."""
    steps = range(2 * BLOCK)
    at = lambda part: lambda t: x[part, t % BLOCK, t // BLOCK : x.shape[2] - 1 + t // BLOCK]
    forward, _ = gru(at(slice(0, 3 * HIDDEN)), model["rec_f"], steps)
    backward, _ = gru(at(slice(3 * HIDDEN, None)), model["rec_b"], steps[::-1])
    filled = np.concatenate([np.arange(BLOCK)[:, None] < size[:-1], np.arange(BLOCK)[:, None] < size[1:]])
    return pool(forward, backward, filled, model)[0]


def projected(model: dict) -> dict:
    """The model with its tables multiplied by the input weights, as scoring uses it."""
    weights = np.concatenate([model["in_f"], model["in_b"]]).T
    return {k: v for k, v in model.items() if k not in TABLE_ROWS} | {k: model[k] @ weights for k in TABLE_ROWS}


def text_logits(rows: np.ndarray, first: np.ndarray, ready: dict) -> tuple[np.ndarray, np.ndarray]:
    """Each text's highest window logit (minus infinity without words) and the block where that window begins."""
    place, owner, size = blocks(first)
    best, where = np.full(len(first) - 1, -np.inf, np.float32), np.zeros(len(first) - 1, np.int64)
    if not rows.shape[1]:
        return best, where
    bias = np.concatenate([ready["bias_f"], ready["bias_b"]])
    part = BLOCKS_AT_ONCE
    logits = np.empty(len(owner) - 1, np.float32)
    for low in range(0, len(logits), part):
        high = min(len(owner), low + part + 1)
        mine = slice(*np.searchsorted(place, [low * BLOCK, high * BLOCK]))
        x = np.zeros(((high - low) * BLOCK, 6 * HIDDEN), np.float32)
        x[place[mine] - low * BLOCK] = sum(ready[k][r[mine]] for k, r in zip(TABLE_ROWS, rows))
        x = np.ascontiguousarray(x.reshape(high - low, BLOCK, -1).transpose(2, 1, 0)) + bias[:, :, None]
        logits[low : high - 1] = window_logits(x, size[low:high], ready)
    window = np.flatnonzero(owner[:-1] >= 0)
    order = window[np.lexsort((logits[window], owner[window]))]
    last = order[np.flatnonzero(np.append(owner[order][1:] != owner[order][:-1], True))]
    best[owner[last]], where[owner[last]] = logits[last], last
    return best, where


def gradients(x_rows: np.ndarray, filled: np.ndarray, toxic: np.ndarray, model: dict) -> dict[str, np.ndarray]:
    """Gradients of the log loss; x_rows: 3 x steps x windows, table rows of the windows' words."""
    steps = range(2 * BLOCK)
    vectors = sum(model[k][r] for k, r in zip(TABLE_ROWS, x_rows)) * filled[:, :, None]
    sides = {}
    for side, order in (("f", steps), ("b", steps[::-1])):
        x = np.matmul(model[f"in_{side}"], vectors.transpose(0, 2, 1)) + model[f"bias_{side}"]
        sides[side] = (*gru(lambda t, x=x: x[t], model[f"rec_{side}"], order), order)
    logit, (states, weight, each) = pool(sides["f"][0], sides["b"][0], filled, model)
    error = (1 / (1 + np.exp(-logit)) - toxic) / len(toxic)
    d_attend = weight * (each - (weight * each).sum(axis=0)) * error
    d_states = model["out"][:, None] * (weight * error)[:, None] + model["attend"][:, None] * d_attend[:, None]
    out = {"shift": error.sum(keepdims=True), "out": np.einsum("tkb,tb->k", states, weight * error), "attend": np.einsum("tkb,tb->k", states, d_attend)}
    d_vectors = np.zeros_like(vectors)
    for k, (side, (_, kept, order)) in enumerate(sides.items()):
        d_x, out[f"rec_{side}"] = gru_gradient(d_states[:, k * HIDDEN : (k + 1) * HIDDEN], kept, model[f"rec_{side}"], order)
        out[f"in_{side}"] = np.matmul(d_x, vectors).sum(axis=0)
        out[f"bias_{side}"] = d_x.sum(axis=(0, 2))[:, None]
        d_vectors += np.matmul(d_x.transpose(0, 2, 1), model[f"in_{side}"]) * filled[:, :, None]
    for k, r in zip(TABLE_ROWS, x_rows):
        out[k] = np.zeros_like(model[k])
        np.add.at(out[k], r.ravel(), d_vectors.reshape(-1, INPUT))
    return out


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 7, steps: int = STEPS) -> dict[str, np.ndarray]:
    """Fit the network to labelled texts (1: toxic) and set its threshold to 0.5.

    Each epoch scores all windows and then learns from the highest of each text.
    A fourth of the texts is left out of learning and sets the threshold.
    Without texts of both classes every text scores like the one class.
    """
    model, rng = initial(seed), np.random.default_rng(seed)
    if len(set(toxic.tolist())) < 2:
        model["out"][:] = 0
        model["shift"][:] = 2 if toxic.any() else -2
        return model
    found = [features(data, offsets) for _, _, data, offsets in text_chunks(texts)]
    rows = np.concatenate([r for r, _ in found], axis=1)
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for _, f in found]))])
    place, _, size = blocks(first)
    padded = np.zeros((3, (len(size) + 1) * BLOCK), np.int32)
    padded[:, place] = rows
    has_word = np.zeros(padded.shape[1], bool)
    has_word[place] = True
    usable = np.flatnonzero(np.diff(first) > 0)
    fourth = usable[3::4]  # sets the threshold, unless a class has too few texts to spare any
    spare = min(np.bincount(toxic[fourth].astype(int), minlength=2)) >= 20
    learnt = np.setdiff1d(usable, fourth) if spare else usable
    classes = [learnt[toxic[learnt] == k] for k in (0, 1)]
    mean, square, step = {k: np.zeros_like(v) for k, v in model.items()}, {k: np.zeros_like(v) for k, v in model.items()}, 0
    epochs = -(-steps * BATCH // (2 * max(map(len, classes))))
    for epoch in range(epochs):
        _, where = text_logits(rows, first, projected(model))
        n = max(map(len, classes))
        order = np.stack([np.resize(rng.permutation(c), n) for c in classes], axis=1).ravel()
        for low in range(0, len(order), BATCH):
            mine = order[low : low + BATCH]
            at = where[mine] * BLOCK + np.arange(2 * BLOCK)[:, None]
            step += 1
            rate = RATE * (1 - 0.8 * epoch / epochs) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for k, g in gradients(padded[:, at], has_word[at], toxic[mine].astype(np.float32), model).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                model[k] -= rate * mean[k] / (np.sqrt(square[k]) + 1e-7)
    best, _ = text_logits(rows, first, projected(model))
    judged = fourth if spare else usable
    scores, truth = best[judged], toxic[judged]
    order = np.argsort(-scores)
    wrong = np.concatenate([[truth.sum()], truth.sum() - np.cumsum(truth[order]) + CLEAN_WEIGHT * np.cumsum(1 - truth[order])])
    cut, ranked = int(np.argmin(wrong)), scores[order]
    model["shift"] -= (ranked[max(cut - 1, 0)] + ranked[min(cut, len(ranked) - 1)]) / 2
    return model


def score_documents(docs: DataFrame, model: dict, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (id, score) for every row: 0 to 1, higher if likelier toxic, 0 for texts without words.

    Repeated rows each get their score; other columns are ignored.
    """
    ready = projected(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_chunks(batch.column(1), SCORE_BYTES):
                best, _ = text_logits(*features(data, offsets), ready)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), pa.array(1 / (1 + np.exp(-best.astype(float))))], [id_column, "score"])

    kind = dict(docs.dtypes)[id_column]
    return docs.select(id_column, text_column).mapInArrow(score, f"`{id_column}` {kind}, score double")


def without_toxic(docs: DataFrame, model: dict, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below 0.5."""
    ready, at = projected(model), docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_chunks(batch.column(at), SCORE_BYTES):
                yield batch.slice(i, j - i).filter(pa.array(text_logits(*features(data, offsets), ready)[0] < 0))

    return docs.mapInArrow(keep, docs.schema)


def train_on(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
             per_class: int = SAMPLE_PER_CLASS) -> dict[str, np.ndarray]:
    """Fit a model on at most ``per_class`` labelled documents of each class, chosen by a hash of their id."""
    chosen = None
    for value in (0, 1):
        part = labels.where(F.col(label_column) == value).select(id_column, F.col(label_column).cast("int").alias("label"))
        part = part.orderBy(F.xxhash64(id_column), id_column).limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    sample = docs.select(id_column, F.col(text_column).alias("text")).join(F.broadcast(chosen), id_column).orderBy(id_column).select("text", "label").toArrow()
    return train(sample.column("text").combine_chunks(), sample.column("label").to_numpy())
