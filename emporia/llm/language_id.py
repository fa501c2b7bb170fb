"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word's bytes forwards and backwards and gives every byte a
distribution over the languages; a document's probabilities pool those of all its bytes.
It is trained by backpropagation through time on the words of all labelled texts: in each
round every task goes on from the common weights with its share of the words, and the
weights that the tasks reach are averaged.  Only the text decides a prediction.

A text that is null or holds no letter is ``und`` with score 0.  Whole texts are read,
whatever their length; words are remembered up to ``CACHED_WORDS`` per task.
With no labelled row at all every text is ``und``.

The network knows only its own languages and names one for any text.  ``calibrate`` lets it
tell the others: a text is then ``und`` too if its words are much less certain to be of the
named language than those of labelled texts that the training didn't read.
"""

from __future__ import annotations

import copy
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.tables import stage

UNDETERMINED = "und"
PIECE = 24
HIDDEN = 10
CACHED_WORDS = 120_000
# Training reads the words in so many rounds, in batches of so many pieces.  A task has about
# SLICE pieces over all rounds, more where that would take over MOST_SLICES tasks.
ROUNDS = 8
BATCH = 768
SLICE = 200_000
MOST_SLICES = 100
# A pair of bytes is familiar if it makes up at least this share of the labelled words' pairs.
FAMILIAR = 1e-6
LETTER = regex.compile(r"\p{L}")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class ByteNetwork:
    """One forward and one backward gated recurrent layer and a softmax over both."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        self.seen, self.least = np.zeros((256, 256), bool), 0.0
        scale = 1 / np.sqrt(hidden)
        self.weights = {"out": np.zeros((2 * hidden, len(languages)), np.float32), "bias": np.zeros(len(languages), np.float32)}
        for way in "fb":
            self.weights["in" + way] = rng.normal(0, 0.3, (257, 3 * hidden)).astype(np.float32)
            self.weights["rec" + way] = rng.normal(0, scale, (hidden, 3 * hidden)).astype(np.float32)

    def _read(self, steps: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """States after each byte as (time, units, sequences).

        ``steps`` is (time, sequences), longest first, with 256 where none is left.
        """
        h = self.hidden
        table, rec = np.ascontiguousarray(self.weights["in" + way].T), self.weights["rec" + way].T
        state, states = np.zeros((h, 0), np.float32), np.zeros((len(steps), h, steps.shape[1]), np.float32)
        left = (steps < 256).sum(1)
        for t in range(len(steps)) if way == "f" else reversed(range(len(steps))):
            before = np.zeros((h, left[t]), np.float32)
            before[:, :state.shape[1]] = state[:, :left[t]]
            given, own = table.take(steps[t, :left[t]], 1), rec @ before
            gates = _sigmoid(given[:2 * h] + own[:2 * h])
            keep, reset = gates[:h], gates[h:]
            new = np.tanh(given[2 * h:] + reset * own[2 * h:])
            if trace is not None:
                trace.append((t, before, own[2 * h:], keep, reset, new))
            state = new + keep * (before - new)
            states[t, :, :left[t]] = state
        return states

    def _label(self, states: np.ndarray) -> np.ndarray:
        scores = states @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(-1, keepdims=True))
        return scores / scores.sum(-1, keepdims=True)

    def positions(self, steps: np.ndarray) -> np.ndarray:
        """Probabilities of each language at each byte; ``steps`` are those of ``pad``, longest first."""
        return self._label(np.concatenate([self._read(steps, way) for way in "fb"], 1).transpose(0, 2, 1))

    def gradients(self, steps: np.ndarray, target: np.ndarray, weight: np.ndarray | float = 1.0) -> tuple[dict[str, np.ndarray], float]:
        """Gradients of the weighted mean cross-entropy over all bytes, by backpropagation through time."""
        h, traces = self.hidden, {"f": [], "b": []}
        longest = np.argsort(-(steps < 256).sum(0), kind="stable")
        steps, target, weight = steps[:, longest], target[longest], np.broadcast_to(np.float32(weight), len(target))[longest]
        there = steps < 256
        at, piece = np.nonzero(there)
        states = np.concatenate([self._read(steps, way, traces[way]) for way in "fb"], 1)[at, :, piece]
        error, hit = self._label(states), (np.arange(len(at)), target[piece])
        share = (weight[piece] / (weight[piece].sum() or 1))[:, None]
        loss = float(-(np.log(error[hit] + 1e-9) * share[:, 0]).sum())
        error[hit] -= 1
        error *= share
        out = {"out": states.T @ error, "bias": error.sum(0)}
        back = np.zeros((len(steps), 2 * h, steps.shape[1]), np.float32)
        back[at, :, piece] = error @ self.weights["out"].T
        values = steps[there]
        order = np.argsort(values, kind="stable")
        met, first = np.unique(values[order], return_index=True)
        for k, way in enumerate("fb"):
            rec = self.weights["rec" + way]
            d_in, d_rec = np.zeros_like(self.weights["in" + way]), np.zeros_like(rec)
            d_state, d_given = np.zeros((h, steps.shape[1]), np.float32), np.empty((len(steps), 3 * h, steps.shape[1]), np.float32)
            for t, before, own, keep, reset, new in reversed(traces[way]):
                n = before.shape[1]
                live = d_state[:, :n] + back[t, k * h:(k + 1) * h, :n]
                fresh = live * (1 - keep)
                d_new = fresh * (1 - new * new)
                d_keep = fresh * (before - new) * keep
                d_reset = d_new * own * reset * (1 - reset)
                d_given[t, :, :n] = np.concatenate([d_keep, d_reset, d_new])
                d_own = np.concatenate([d_keep, d_reset, d_new * reset])
                d_rec += before @ d_own.T
                d_state[:, :n] = live * keep + rec @ d_own
            d_in[met] = np.add.reduceat(d_given[at, :, piece][order], first, 0)
            out["in" + way], out["rec" + way] = d_in, d_rec
        return out, loss

    def train(self, pieces: list[bytes], target: np.ndarray, weight: np.ndarray, state: TrainingState, start: float, end: float) -> None:
        """Adam over batches of labelled pieces, each read once, from ``start`` to ``end`` of the whole training."""
        batches = -(-len(pieces) // BATCH)
        for n, pick in enumerate(np.array_split(np.arange(len(pieces)), batches)):
            grads, _ = self.gradients(pad([pieces[i] for i in pick]), target[pick], weight[pick])
            rate = 0.02 * (1 - 0.9 * (start + (end - start) * n / batches))
            state.steps += 1
            for k, g in grads.items():
                mean, square = state.mean[k], state.square[k]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                self.weights[k] -= (rate * (mean / (1 - 0.9 ** state.steps)) / (np.sqrt(square / (1 - 0.99 ** state.steps)) + 1e-6)).astype(np.float32)


class TrainingState:
    """Adam's running means, which go from round to round with the weights."""

    def __init__(self, network: ByteNetwork):
        self.steps = 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in network.weights.items()} for _ in range(2))

    def pack(self, network: ByteNetwork) -> bytes:
        return np.concatenate([part[k].ravel() for part in (network.weights, self.mean, self.square) for k in sorted(part)]).astype(np.float32).tobytes()

    def unpack(self, network: ByteNetwork, values: np.ndarray) -> None:
        at = 0
        for part in (network.weights, self.mean, self.square):
            for k in sorted(part):
                part[k] = values[at:at + part[k].size].reshape(part[k].shape).astype(np.float32)
                at += part[k].size


def pad(pieces: list[bytes]) -> np.ndarray:
    """Pieces as columns of byte values, 256 after their ends."""
    longest = max(map(len, pieces))
    steps = np.full((len(pieces), longest), 256, np.int64)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    steps[np.arange(longest) < lengths[:, None]] = np.frombuffer(b"".join(pieces), np.uint8)
    return np.ascontiguousarray(steps.T)


def byte_pairs(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each pair of neighbouring bytes, by piece, and which of these pairs exist."""
    return np.minimum(steps[:-1], 255) * 256 + np.minimum(steps[1:], 255), steps[1:] < 256


def cut(word: str) -> list[bytes]:
    """A word's bytes after a space, in pieces of at most ``PIECE``."""
    raw = b" " + word.encode()
    return [raw[i:i + PIECE] for i in range(0, len(raw), PIECE)]


def different_texts(labelled: DataFrame, text: str, lang: str) -> DataFrame:
    """``text, lang`` of all labelled texts; a text counts once, however many copies it has."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    return rows.where("text is not null and lang is not null").distinct()


def count_pieces(texts: DataFrame) -> DataFrame:
    """``lang, piece, n``: how often the texts of each language hold each piece of a word."""
    kind = pa.schema([("lang", pa.string()), ("piece", pa.binary()), ("n", pa.int64())])

    def table(counts: dict[str, Counter]) -> pa.RecordBatch:
        rows = [(lang, p, n) for lang, words in counts.items() for w, n in words.items() for p in cut(w)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kind.types)], schema=kind)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for i in range(0, len(batch), 500):
                some = batch.slice(i, 500)
                for text, lang in zip(some["text"].to_pylist(), some["lang"].to_pylist()):
                    counts.setdefault(lang, Counter()).update(text.split())
                if sum(map(len, counts.values())) > CACHED_WORDS:
                    yield table(counts)
                    counts = {}
        if any(counts.values()):
            yield table(counts)

    return texts.mapInArrow(count, "lang string, piece binary, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))


def familiar_pairs(pieces: DataFrame) -> np.ndarray:
    """Which pairs of bytes are usual in ``pieces``, each weighing its ``share``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256 * 256)
        for batch in batches:
            for i in range(0, len(batch), 4096):
                some = batch.slice(i, 4096)
                pairs, exist = byte_pairs(pad(some["piece"].to_pylist()))
                total += np.bincount(pairs.ravel(), (exist * some["share"].to_numpy()).ravel(), len(total))
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["pair", "share"])

    shares = np.zeros(256 * 256)
    for pair, share in pieces.select("piece", "share").mapInArrow(add, "pair long, share double").groupBy("pair").agg(F.sum("share")).collect():
        shares[pair] = share
    return (shares >= FAMILIAR * shares.sum()).reshape(256, 256) & (shares > 0).reshape(256, 256)


def train_network(labelled: DataFrame, text: str = "text", lang: str = "lang") -> ByteNetwork:
    """Train on every word of all labelled rows; each language weighs the same, however much text it has.

    Only the weights pass through the driver, once a round from at most ``MOST_SLICES`` tasks.
    """
    counts = stage(count_pieces(different_texts(labelled, text, lang)), "language_words")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"), F.count("n").alias("pieces")).orderBy("lang").collect()
    network = ByteNetwork([r["lang"] for r in totals])
    if not totals:
        return network
    # A usual piece is read several times, so that no reading weighs more than 1.
    wanted = max(SLICE, sum(r["pieces"] for r in totals))
    numbers = F.create_map(*[F.lit(x) for i, r in enumerate(totals) for x in (r["lang"], i)])
    unit = F.create_map(*[F.lit(x) for r in totals for x in (r["lang"], wanted / len(totals) / r["total"])])
    slices = min(-(-wanted // SLICE), MOST_SLICES)
    shares = counts.select("piece", numbers[F.col("lang")].alias("target"), (F.col("n") * unit[F.col("lang")]).alias("share"))
    network.seen = familiar_pairs(shares)
    times = F.ceil("share").cast("int")
    readings = shares.select("piece", "target", (F.col("share") / times).alias("weight"), F.explode(F.sequence(F.lit(1), times)).alias("time"))
    order = F.xxhash64("piece", "target", "time")
    readings = stage(readings.select("piece", "target", "weight", order.alias("place"), F.pmod(order, F.lit(ROUNDS)).alias("round"),
                                     F.pmod(F.shiftright(order, 8), F.lit(slices)).alias("slice")), "language_readings")
    state = TrainingState(network)
    for n in range(ROUNDS):
        train_round(network, state, readings.where(F.col("round") == n), slices, n)
    return network


def train_round(network: ByteNetwork, state: TrainingState, readings: DataFrame, slices: int, n: int) -> None:
    """Let a task for each slice train on its readings, and go on from the mean of what they reach."""

    def fit(rows: pa.Table) -> pa.Table:
        rows, (own, means) = rows.sort_by("place"), copy.deepcopy((network, state))  # a task may hold several slices
        own.train(rows["piece"].to_pylist(), rows["target"].to_numpy(), rows["weight"].to_numpy(), means, n / ROUNDS, (n + 1) / ROUNDS)
        return pa.table({"slice": rows["slice"][:1], "steps": [means.steps], "state": pa.array([means.pack(own)], pa.binary())})

    dealt = readings.repartition(2 * slices, "slice").groupBy("slice")
    reached = sorted(dealt.applyInArrow(fit, "slice long, steps long, state binary").collect())
    if reached:
        state.unpack(network, np.mean([np.frombuffer(r["state"], np.float32) for r in reached], 0))
        state.steps = max(r["steps"] for r in reached)


def calibrate(network: ByteNetwork, held_out: DataFrame, text: str = "text", lang: str = "lang") -> None:
    """Set how certain a text's words must be, from all labelled rows that the training didn't read.

    The bound lies halfway between a blind guess and what 99 in 100 of these texts reach.
    """
    shared = held_out.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def certainty(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(shared.value)
        for batch in batches:
            yield pa.array([c for i in range(0, len(batch), 500) for c in reader.certainties(batch.slice(i, 500).to_pylist())], pa.float64())

    # Rounded, so that the percentile's table of values stays small however many texts there are.
    reached = different_texts(held_out, text, lang).select(F.round(certainty("text"), 4).alias("reached"))
    low = reached.agg(F.percentile("reached", F.lit(0.01))).first()[0]
    if low is not None:
        guess = 1 / len(network.languages) if len(network.languages) > 1 else 0
        network.least = (guess + low) / 2


class Reader:
    """Pools the network's labels over texts, remembering words it has read."""

    def __init__(self, network: ByteNetwork):
        self.network, self.rows = network, {}
        self.sums = np.zeros((0, len(network.languages) + 1), np.float64)
        self.known = np.zeros((0, 2), bool)  # holds a letter; holds only pairs of bytes met in training

    def _learn(self, words: list[str]) -> None:
        pieces = [cut(w) for w in words]
        owner = np.repeat(np.arange(len(words)), [len(p) for p in pieces])
        flat = [p for own in pieces for p in own]
        order = np.argsort([-len(p) for p in flat], kind="stable")
        sums, strange = np.zeros((len(words), self.sums.shape[1])), np.zeros(len(words))
        for i in range(0, len(flat), 4096):
            some = order[i:i + 4096]
            steps = pad([flat[j] for j in some])
            there = steps < 256
            logs = np.log(self.network.positions(steps) + 1e-6)
            np.add.at(sums, owner[some], np.column_stack([np.einsum("tnl,tn->nl", logs, there), there.sum(0)]))
            pairs, exist = byte_pairs(steps)
            np.add.at(strange, owner[some], (exist & ~self.network.seen.ravel()[pairs]).sum(0))
        self.rows |= zip(words, range(len(self.sums), len(self.sums) + len(words)))
        self.sums = np.concatenate([self.sums, sums])
        lettered = np.fromiter((LETTER.search(w) is not None for w in words), bool, len(words))
        self.known = np.concatenate([self.known, np.column_stack([lettered, strange == 0])])

    def _certainty(self, at: np.ndarray, language: int) -> float:
        """Mean probability of a language over the words with letters; 0 for those with unknown pairs of bytes."""
        at = at[self.known[at, 0]]
        return float((np.exp(self.sums[at, language] / self.sums[at, -1]) * self.known[at, 1]).mean())

    def _find(self, texts: list[str | None]) -> list[np.ndarray]:
        """Where the words of each text are remembered; none for a text without letters."""
        split = [text.split() if text and LETTER.search(text) else [] for text in texts]
        if len(self.rows) > CACHED_WORDS:
            self.rows, self.sums, self.known = {}, self.sums[:0].copy(), self.known[:0].copy()
        if new := list({w for words in split for w in words} - self.rows.keys()):
            self._learn(new)
        return [np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words)) for words in split]

    def certainties(self, texts: list[str | None]) -> list[float | None]:
        """How certain the words of each text are to be of its likeliest language; null without words."""
        return [self._certainty(at, int(self.sums[at, :-1].sum(0).argmax())) if len(at) else None for at in self._find(texts)]

    def read(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        if not self.network.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        names, scores = [], []
        for at in self._find(texts):
            if not len(at):
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            total = self.sums[at].sum(0)
            # bytes of a word are not independent: a text counts as at most 40 of them
            logs = total[:-1] / total[-1] * min(total[-1], 40)
            chance = np.exp(logs - logs.max())
            best = int(chance.argmax())
            if self.network.least and self._certainty(at, best) < self.network.least:
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            names.append(self.network.languages[best])
            scores.append(float(chance[best] / chance.sum()))
        return names, scores


def predict_column(text: Column, network) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text column; ``network`` is a broadcast."""
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(network.value)
        for batch in batches:
            names, scores = [], []
            for i in range(0, len(batch), 500):
                some = reader.read(batch.slice(i, 500).to_pylist())
                names += some[0]
                scores += some[1]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], fields=list(kind))

    return predict(text)


def identify(docs: DataFrame, network: ByteNetwork, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into`` holding the predicted language and its score."""
    return docs.withColumn(into, predict_column(F.col(text), docs.sparkSession.sparkContext.broadcast(network)))
