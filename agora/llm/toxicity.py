"""Toxicity of whole texts by a small bidirectional gated recurrent network.

Each word's input adds what its characters (hashed runs of three to five) and the word itself
say. The network reads overlapping windows of words in both directions, pools them by
attention, and gives each window a probability; a text scores as its most toxic window. It is
trained in numpy on a bounded sample of labelled texts. As a label covers a whole text, each
toxic text is represented by the window that the network so far finds most toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from agora.llm.batches import SpanHashes, byte_view, separator_table, slices, word_spans
from agora.llm.scratch import free_name

#: Words in a window, and from one window's start to the next.
WINDOW, STEP = 32, 24
#: Hashed features, length of their vectors, and hidden units in each direction.
FEATURES, WIDTH, HIDDEN = 1 << 15, 12, 8
RUNS = (3, 4, 5)
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN = separator_table(bytes(b for b in range(128) if not chr(b).isalnum()))
WINDOWS_AT_ONCE, WORDS_AT_ONCE = 4096, 8192
#: Bytes of training texts whose words are told apart together.
LOT_BYTES = 4 << 20
#: Texts that score at least this much count as toxic.
THRESHOLD = 0.3


class Windows:
    """The windows of some texts: distinct words with their features, and word numbers by window."""

    def __init__(self, texts: pa.Array):
        data, offsets = byte_view(texts)
        starts, ends, bounds = word_spans(data, offsets, BETWEEN)
        hashes = SpanHashes(data)
        _, first, self.words = np.unique(hashes.of(starts, ends), return_index=True, return_inverse=True)
        self.features, self.feature_starts = _features(hashes, starts[first], ends[first])
        self.counts = np.diff(bounds)
        more = np.maximum(0, -(-(self.counts - WINDOW) // STEP))
        windows = np.where(self.counts > 0, more + 1, 0)
        self.text = np.repeat(np.arange(len(windows)), windows)
        nth = np.arange(len(self.text)) - (np.cumsum(windows) - windows)[self.text]
        # The last window ends with the text.
        self.start = bounds[self.text] + np.minimum(nth * STEP, np.maximum(0, self.counts[self.text] - WINDOW))
        self.length = np.minimum(self.counts[self.text], WINDOW)

    @classmethod
    def joined(cls, parts: list[Windows]) -> Windows:
        """Windows of several lots of texts in a row; a word that several lots have counts as often."""
        whole = cls(pa.array([], pa.string()))
        sizes = {"words": "feature_starts", "feature_starts": "features", "text": "counts", "start": "words"}
        for name in ("words", "features", "feature_starts", "counts", "text", "start", "length"):
            own, before = [getattr(p, name) for p in parts], 0
            if name in sizes:  # numbers that point into another list move by what stands before
                for i, p in enumerate(parts):
                    own[i] = own[i] + before
                    before += len(getattr(p, sizes[name]))
            setattr(whole, name, np.concatenate(own))
        return whole

    def numbers(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of some windows by position, and which positions hold a word."""
        at = np.arange(WINDOW)[:, None]
        held = at < self.length[some]
        return self.words[np.where(held, self.start[some] + at, 0)], held

    def features_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers of some distinct words, and where each word's begin."""
        starts = self.feature_starts[words]
        counts = np.append(self.feature_starts, len(self.features))[words + 1] - starts
        begin = np.cumsum(counts) - counts
        return self.features[np.arange(counts.sum()) + np.repeat(starts - begin, counts)], begin


def _features(hashes: SpanHashes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of each word, one after the other, and where each word's begin."""
    size = ends - starts
    counts = [np.ones(len(starts), np.int64), *(np.maximum(0, size - n + 1) for n in RUNS)]
    total = sum(counts)
    begin = np.cumsum(total) - total
    features = np.empty(int(total.sum()), np.int32)
    at = begin.copy()
    for n, count in zip((None, *RUNS), counts):
        word = np.repeat(np.arange(len(starts)), count)
        nth = np.arange(len(word)) - (np.cumsum(count) - count)[word]
        first = starts[word] + nth
        features[at[word] + nth] = (hashes.of(first, ends[word] if n is None else first + n) + np.uint64(n or 0)) % np.uint64(FEATURES)
        at += count
    return features, begin


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(np.minimum(x, 60, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


class ToxicityNetwork:
    """Weights by name; ``f`` and ``b`` stand for the two directions."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        shape = {"features": (FEATURES, WIDTH), "attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
        for way in "fb":
            shape |= {f"in_{way}": (WIDTH, 3 * HIDDEN), f"own_{way}": (HIDDEN, 3 * HIDDEN), f"bias_{way}": (3 * HIDDEN,)}
        self.weights = {k: draw(0, 0.3 if k[:3] != "bia" else 0.0, s).astype(np.float32) for k, s in shape.items()}

    def word_vectors(self, windows: Windows, words: np.ndarray | None = None) -> np.ndarray:
        """Vectors of all distinct words, or of some."""
        features, starts = windows.features, windows.feature_starts
        if words is not None:
            features, starts = windows.features_of(words)
        if not len(starts):
            return np.zeros((1, WIDTH), np.float32)
        ends = np.append(starts[1:], len(features))
        vectors = np.empty((len(starts), WIDTH), np.float32)
        for i in range(0, len(starts), WORDS_AT_ONCE):
            some = slice(i, i + WORDS_AT_ONCE)
            first = starts[i]
            found = self.weights["features"][features[first : ends[some][-1]]]
            vectors[some] = np.add.reduceat(found, starts[some] - first, axis=0)
        return vectors / np.sqrt(ends - starts)[:, None].astype(np.float32)

    def read(self, inputs: dict[str, np.ndarray], numbers: np.ndarray, held: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Probability of each window. ``inputs``: each word's part in the gates, by direction."""
        n, h, w = numbers.shape[1], HIDDEN, self.weights
        states = np.empty((WINDOW, n, 2 * h), np.float32)
        full = held.all()
        for way, order, side in (("f", range(WINDOW), slice(0, h)), ("b", range(WINDOW - 1, -1, -1), slice(h, 2 * h))):
            state = np.zeros((n, h), np.float32)
            for t in order:
                given, own = inputs[way][numbers[t]], state @ w[f"own_{way}"]
                gates = _sigmoid(given[:, : 2 * h] + own[:, : 2 * h])
                keep, reset = gates[:, :h], gates[:, h:]
                new = np.tanh(given[:, 2 * h :] + reset * own[:, 2 * h :])
                after = new + keep * (state - new)
                if not full:
                    after = np.where(held[t][:, None], after, state)
                if trace is not None:
                    trace[way, t] = state, own, keep, reset, new
                state = after
                states[t, :, side] = state
        weight = np.exp(np.where(held, states @ w["attend"], -60))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if trace is not None:
            trace |= {"states": states, "weight": weight, "pooled": pooled}
        return _sigmoid(pooled @ w["out"] + w["bias"])

    def scores(self, windows: Windows) -> np.ndarray:
        """Probability of every window."""
        vectors, found = self.word_vectors(windows), np.zeros(len(windows.text), np.float32)
        inputs = {way: vectors @ self.weights[f"in_{way}"] + self.weights[f"bias_{way}"] for way in "fb"}
        order = np.argsort(windows.length, kind="stable")
        for i in range(0, len(order), WINDOWS_AT_ONCE):
            some = order[i : i + WINDOWS_AT_ONCE]
            found[some] = self.read(inputs, *windows.numbers(some))
        return found

    def gradients(self, windows: Windows, some: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy over some windows."""
        w, h, trace = self.weights, HIDDEN, {}
        numbers, held = windows.numbers(some)
        used, numbers = np.unique(numbers, return_inverse=True)
        numbers = numbers.reshape(held.shape)
        own_vectors = self.word_vectors(windows, used)
        inputs = {way: own_vectors @ w[f"in_{way}"] + w[f"bias_{way}"] for way in "fb"}
        error = (self.read(inputs, numbers, held, trace) - labels) / np.float32(len(some))
        states, weight, pooled = trace["states"], trace["weight"], trace["pooled"]
        grads = {"out": error @ pooled, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * w["out"]
        to_weight = np.einsum("nh,tnh->tn", to_pooled, states)
        to_attend = weight * (to_weight - (weight * to_weight).sum(0))
        grads["attend"] = np.einsum("tn,tnh->h", to_attend, states)
        to_states = weight[:, :, None] * to_pooled + to_attend[:, :, None] * w["attend"]
        to_vectors = np.zeros_like(own_vectors)
        for way, order, side in (("f", range(WINDOW - 1, -1, -1), slice(0, h)), ("b", range(WINDOW), slice(h, 2 * h))):
            back, to_own = np.zeros((len(some), h), np.float32), np.zeros_like(w[f"own_{way}"])
            to_given = np.empty((WINDOW, len(some), 3 * h), np.float32)
            for t in order:
                state, own, keep, reset, new = trace[way, t]
                all_back = back + to_states[t, :, side]
                change = np.where(held[t][:, None], all_back, 0)
                to_new = change * (1 - keep) * (1 - new * new)
                gates = np.concatenate([change * (state - new) * keep * (1 - keep), to_new * own[:, 2 * h :] * reset * (1 - reset), to_new * reset], 1)
                to_own += state.T @ gates
                to_given[t] = gates
                to_given[t, :, 2 * h :] = to_new
                back = all_back - change + change * keep + gates @ w[f"own_{way}"].T
            flat = to_given.reshape(-1, 3 * h)
            by_word = np.stack([np.bincount(numbers.ravel(), c, len(used)) for c in flat.T], 1).astype(np.float32)
            grads |= {f"own_{way}": to_own, f"bias_{way}": flat.sum(0), f"in_{way}": own_vectors.T @ by_word}
            to_vectors += by_word @ w[f"in_{way}"].T
        features, begin = windows.features_of(used)
        counts = np.diff(np.append(begin, len(features)))
        word = np.repeat(np.arange(len(used)), counts)
        to_vectors /= np.sqrt(counts)[:, None]
        grads["features"] = np.stack([np.bincount(features, c[word], FEATURES) for c in to_vectors.T], 1)
        return grads


def train(texts: list[str], labels: list[int], rounds: int = 5, batch: int = 256, steps: int = 40, seed: int = 7) -> ToxicityNetwork:
    """Fit a network by Adam; ``steps`` batches in each round, half of their windows from toxic texts."""
    network, random = ToxicityNetwork(seed), np.random.default_rng(seed)
    lots = slices([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])], "text", LOT_BYTES)
    windows = Windows.joined([Windows(lot["text"]) for lot in lots] or [Windows(pa.array([], pa.string()))])
    toxic = np.array(labels, bool)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.weights.items()}
    clean = np.flatnonzero(~toxic[windows.text])
    if not len(clean) or not toxic[windows.text].any():
        network.weights["bias"][:] = -4  # nothing to tell apart: every text scores 0.02
        network.weights["out"][:] = 0
        return network
    done = 0
    for turn in range(rounds):
        if turn:
            scores = network.scores(windows)
            order = np.lexsort((-scores, windows.text))
            best = order[np.append(True, np.diff(windows.text[order]) > 0)]
            positive = best[toxic[windows.text[best]]]
            hard = clean[np.argsort(-scores[clean])[: max(batch, len(clean) // 50)]]
        else:  # at first, windows of the shortest toxic texts: most of these hold what made them toxic
            few = np.flatnonzero(toxic[windows.text])
            positive, hard = few[np.argsort(windows.counts[windows.text[few]], kind="stable")][: max(batch, len(few) // 10)], clean
        for _ in range(steps):
            some = np.concatenate([random.choice(positive, batch // 2), random.choice(clean, batch // 4), random.choice(hard, batch // 4)])
            grads = network.gradients(windows, some, toxic[windows.text[some]].astype(np.float32))
            done += 1
            for k, grad in grads.items():
                mean, square = moments[k]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                network.weights[k] -= (0.01 * mean / (1 - 0.9**done) / (np.sqrt(square / (1 - 0.99**done)) + 1e-6)).astype(np.float32)
    return network


def held_out(doc_id: Column) -> Column:
    """The rows that no network may learn from: a quarter, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit(docs: DataFrame, labels: DataFrame, most: int = 2000) -> ToxicityNetwork:
    """Train on labelled documents outside the held-out quarter: at most ``most`` toxic and twice as many clean ones.

    The sample is drawn by a hash of the id. Only its ids are looked up among the documents. If
    it lacks toxic or clean texts, the network has nothing to learn from and gives all texts one low score.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    by_hash = lambda toxic, n: known.where((F.col("toxic") > 0) == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    sample = F.broadcast(by_hash(True, most).unionByName(by_hash(False, 2 * most)))
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        weights = train([text for _, text, _ in texts], [int(toxic > 0) for _, _, toxic in texts]).weights
        yield pa.RecordBatch.from_arrays([pa.array(list(weights)), pa.array([w.tobytes() for w in weights.values()])], ["name", "weights"])

    # The sample has a fixed bound, so one task can hold it; only the weights reach the driver.
    network = train([], [])
    for row in rows.repartition(1).mapInArrow(learn, "name string, weights binary").collect():
        network.weights[row.name] = np.frombuffer(row.weights, np.float32).reshape(network.weights[row.name].shape)
    return network


def score_documents(docs: DataFrame, network: ToxicityNetwork, keep: tuple[str, ...] | list[str] = ("doc_id",), name: str = "score") -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` and, as ``name``, its score from 0 to 1; a text without words scores 0."""
    text = free_name(docs, "scored_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            windows, scores = Windows(batch[text]), np.zeros(batch.num_rows)
            np.maximum.at(scores, windows.text, network.scores(windows))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], [*keep, name])

    rows = docs.select(*keep, F.col("text").alias(text))
    return rows.mapInArrow(run, StructType([*rows.schema.fields[:-1], StructField(name, DoubleType())]))
