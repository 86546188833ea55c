"""Document log-likelihood by a gated recurrent language model.

Words are predicted in three factors.  A softmax over word classes and one over the
units of the class follow from the recurrent state; a unit is one frequent word or
all rarer words with the same ending, and within a unit words share its probability
by their counts in the corpus.  Every string therefore has a probability, also words
never seen.  Counts cover the whole corpus, and so does the network: every task learns
from its own share of the texts, and the weights are averaged after each round.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.texts import ddl, id_and_text, record_batch
from quiver.session import fresh_dir
from quiver.sources.tables import load_table

CLASSES = 24
CLASS_UNITS = 24
ENDINGS = 128  # units of rarer words, by their last two bytes; the last one holds all other endings
HIDDEN = 32
WINDOW = 32  # tokens through which errors are propagated
STREAMS = 256  # texts read side by side in training, fewer where that would leave under FEWEST_STEPS steps
ROUNDS = 3  # each learns from its own part of the documents
FEWEST_STEPS = 100
HELD_TOKENS = 1 << 20  # that a task learns from at once
FREQUENT_WORDS = 100_000  # words whose counts every task holds; those of others are joined
HELD_WORDS = 400_000
END = b""  # what ends each document, counted as a token


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, then the end."""
    return [*text.encode().lower().split(), END]


@dataclass
class Lexicon:
    """Frequent words with their counts, and the unit of every word."""

    places: dict[bytes, int]  # of the frequent words in the two arrays
    counts: np.ndarray
    units: np.ndarray
    endings: dict[bytes, int]  # units of the other words
    masses: np.ndarray  # of the units: counts of their words, each raised by a half

    def read(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """The place of each word, -1 for those not frequent; its unit; the words not frequent."""
        places = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        other = np.flatnonzero(places < 0)
        units, rare = self.units[places], [words[i] for i in other.tolist()]
        rest = len(self.masses) - 1
        units[other] = [self.endings.get(w[-2:], rest) for w in rare]
        return places, units, rare


@dataclass
class Network:
    """A gated recurrent unit with a class-factored softmax; ``parts`` holds its weights.

    Those of the two gates and of the new state lie one after the other along the first axis.
    """

    parts: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, masses: np.ndarray, seed: int = 11) -> Network:
        """Predicts each unit by its share of the corpus until it has learned more."""
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        shares = masses.reshape(CLASSES, CLASS_UNITS) + 1e-9
        return cls(
            {
                "inputs": small(3, masses.size, HIDDEN),
                "recurrent": small(3, HIDDEN, HIDDEN),
                "classes": np.zeros((HIDDEN, CLASSES), np.float32),
                "class_bias": np.log(shares.sum(1) / shares.sum()).astype(np.float32),
                "units": np.zeros((CLASSES, HIDDEN, CLASS_UNITS), np.float32),
                "unit_bias": np.log(shares / shares.sum(1, keepdims=True)).astype(np.float32),
            }
        )

    def step(self, state: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after reading ``units``, and what the way back needs."""
        given, kept = self.parts["inputs"].take(units, 1), state @ self.parts["recurrent"]
        keep, reset = 1 / (1 + np.exp(-given[:2] - kept[:2]))
        new = np.tanh(given[2] + reset * kept[2])
        return new + keep * (state - new), (state, keep, reset, new, kept[2])

    def log_likelihood(self, states: np.ndarray, units: np.ndarray, slopes: dict[str, np.ndarray] | None = None):
        """Natural log of the probability of each unit; with ``slopes`` also adds to them and returns those of the states."""
        order = np.argsort((units // CLASS_UNITS).astype(np.int16), kind="stable")
        states, (classes, within) = states.take(order, 0), np.divmod(units[order], CLASS_UNITS)
        found, errors = _chosen(states, self.parts["classes"], self.parts["class_bias"], classes, slopes is not None)
        back = None
        if slopes is not None:
            slopes["classes"] += (errors @ states).T
            slopes["class_bias"] += errors.sum(1)
            back = errors.T @ self.parts["classes"].T
        bounds = np.searchsorted(classes, np.arange(CLASSES + 1))
        for c, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if a == b:
                continue
            own, weights = states[a:b], self.parts["units"][c]
            more, errors = _chosen(own, weights, self.parts["unit_bias"][c], within[a:b], slopes is not None)
            found[a:b] += more
            if slopes is not None:
                slopes["units"][c] += (errors @ own).T
                slopes["unit_bias"][c] += errors.sum(1)
                back[a:b] += errors.T @ weights.T
        places = np.empty_like(order)
        places[order] = np.arange(len(order))
        return found[places], None if back is None else back.take(places, 0)

    def score(self, documents: list[np.ndarray], side_by_side: int = 512) -> np.ndarray:
        """Log10 probability of each document's units, the state carried from window to window."""
        totals = np.zeros(len(documents))
        order = np.argsort([-len(d) for d in documents], kind="stable")
        for at in range(0, len(order), side_by_side):
            rows = order[at : at + side_by_side]
            lengths = np.array([len(documents[r]) for r in rows])
            state, last = np.zeros((len(rows), HIDDEN), np.float32), np.zeros(len(rows), np.int64)
            for start in range(0, lengths[0], WINDOW):
                open_rows = int(np.searchsorted(-lengths, -start))
                window = np.zeros((open_rows, WINDOW), np.int64)
                for i in range(open_rows):
                    part = documents[rows[i]][start : start + WINDOW]
                    window[i, : len(part)] = part
                states, units, owners = [], [], []
                for t in range(min(WINDOW, lengths[0] - start)):
                    n = int(np.searchsorted(-lengths, -(start + t)))  # longer than start + t
                    state, _ = self.step(state[:n], last[:n])
                    last = window[:n, t]
                    states.append(state)
                    units.append(last)
                    owners.append(rows[:n])
                found, _ = self.log_likelihood(np.concatenate(states), np.concatenate(units))
                totals += np.bincount(np.concatenate(owners), found, len(documents))
        return totals / math.log(10)

    def learn(self, parts: Iterator[np.ndarray], rate: float = 0.01) -> int:
        """Truncated backpropagation over all of ``parts``, units of joined documents; how many there were."""
        means = {k: np.zeros_like(v) for k, v in self.parts.items()}
        squares = {k: np.zeros_like(v) for k, v in self.parts.items()}
        step = total = 0
        for units in parts:
            total += len(units)
            count = max(1, min(STREAMS, len(units) // (WINDOW * FEWEST_STEPS)))
            length = -(-len(units) // count)
            joined = np.concatenate([[0], np.resize(units, count * length)])  # the end of a text comes before the first
            given, wanted = joined[:-1].reshape(count, length), joined[1:].reshape(count, length)
            state = np.zeros((count, HIDDEN), np.float32)
            for at in range(0, length, WINDOW):
                step += 1
                state, slopes = self._slopes(state, given[:, at : at + WINDOW], wanted[:, at : at + WINDOW])
                for k, slope in slopes.items():
                    means[k] += 0.1 * (slope - means[k])
                    squares[k] += 0.01 * (slope * slope - squares[k])
                    self.parts[k] += rate * means[k] / (1 - 0.9**step) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-6)
        return total

    def _slopes(self, state: np.ndarray, given: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The state after a window, and the mean slopes of its log-likelihood by the weights."""
        slopes = {k: np.zeros_like(v) for k, v in self.parts.items()}
        traces, states = [], []
        for t in range(given.shape[1]):
            state, trace = self.step(state, given[:, t])
            traces.append(trace)
            states.append(state)
        _, back = self.log_likelihood(np.concatenate(states), wanted.T.ravel(), slopes)
        self._back(traces, back.reshape(len(states), *state.shape), given, slopes)
        return state, {k: slope / given.size for k, slope in slopes.items()}

    def _back(self, traces: list[tuple], errors: np.ndarray, given: np.ndarray, slopes: dict[str, np.ndarray]) -> None:
        later, backwards = np.zeros_like(errors[0]), self.parts["recurrent"].transpose(0, 2, 1)
        given_slopes = np.empty((*errors.shape[:2], 3, HIDDEN), np.float32)
        for t in reversed(range(len(traces))):
            state, keep, reset, new, kept = traces[t]
            total, forget = errors[t] + later, 1 - keep
            to_new = total * forget * (1 - new * new)
            to_kept = np.empty((3, *state.shape), np.float32)
            to_kept[0] = total * (state - new) * keep * forget
            to_kept[2] = to_new * reset
            to_kept[1] = to_kept[2] * kept * (1 - reset)
            given_slopes[t, :, :2] = to_kept[:2].transpose(1, 0, 2)
            given_slopes[t, :, 2] = to_new
            slopes["recurrent"] += state.T @ to_kept
            later = total * keep + (to_kept @ backwards).sum(0)
        units = given.T.ravel()
        order = np.argsort(units, kind="stable")
        found, begins = np.unique(units[order], return_index=True)
        sums = np.add.reduceat(given_slopes.reshape(len(units), -1).take(order, 0), begins)
        slopes["inputs"][:, found] = sums.reshape(-1, 3, HIDDEN).transpose(1, 0, 2)


def _chosen(
    states: np.ndarray, weights: np.ndarray, bias: np.ndarray, chosen: np.ndarray, sloped: bool
) -> tuple[np.ndarray, np.ndarray | None]:
    """Log softmax at ``chosen`` and, if ``sloped``, its slope by the logits, one column for each state."""
    logits = weights.T @ states.T + bias[:, None]
    logits -= logits.max(0)
    columns = np.arange(len(chosen))
    found = logits[chosen, columns]
    powers = np.exp(logits)
    sums = powers.sum(0)
    found -= np.log(sums)
    if not sloped:
        return found, None
    errors = powers / -sums
    errors[chosen, columns] += 1
    return found, errors


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of the ids, on which the model never learns; a null id is not in it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 1, F.lit(False))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its ``count`` over all ``docs``; the empty word stands for their ends."""
    types = {"word": "binary", "count": "long"}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(words_of(text.as_py()))
                if len(held) > HELD_WORDS:
                    yield record_batch(types, list(held), list(held.values()))
                    held.clear()
        yield record_batch(types, list(held), list(held.values()))

    return id_and_text(docs).mapInArrow(counted, ddl(types)).groupBy("word").agg(F.sum("count").alias("count"))


def lexicon_of(counts: DataFrame) -> Lexicon:
    """The frequent words and the units; of the counts only this bounded part reaches the driver."""
    short = counts.where("length(word) <= 64")
    least, held = 1, 0
    for r in short.groupBy("count").agg(F.count("*").alias("words")).orderBy(F.desc("count")).limit(FREQUENT_WORDS).toLocalIterator():
        held += r["words"]
        if held > FREQUENT_WORDS:
            least = r["count"] + 1
            break
    frequent = {bytes(r["word"]): r["count"] for r in short.where(F.col("count") >= least).collect()}
    frequent.setdefault(END, 0)
    words = sorted(frequent, key=lambda w: (w != END, -frequent[w], w))
    size = CLASSES * CLASS_UNITS
    first = size - ENDINGS
    single = words[:first]
    own = counts.sparkSession.createDataFrame([(w,) for w in single], "word binary")
    ends = (
        counts.join(F.broadcast(own), "word", "left_anti")
        .groupBy(F.expr("substring(word, -2, 2)").alias("ending"))
        .agg(F.sum(F.col("count") + 0.5).alias("mass"))
    )
    top = ends.orderBy(F.desc("mass"), "ending").limit(ENDINGS - 1).collect()
    endings = {bytes(r["ending"]): first + i for i, r in enumerate(top)}
    masses = np.zeros(size)
    masses[: len(single)] = [frequent[w] + 0.5 for w in single]
    masses[first : first + len(top)] = [r["mass"] for r in top]
    masses[-1] = max(0.0, (ends.agg(F.sum("mass")).first()[0] or 0.0) - sum(r["mass"] for r in top))
    masses[first:] += 0.5  # for words never seen
    units = np.array([i if i < first else endings.get(w[-2:], size - 1) for i, w in enumerate(words)])
    return Lexicon({w: i for i, w in enumerate(words)}, np.array([frequent[w] for w in words]), units, endings, masses)


def joined_units(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[np.ndarray]:
    """The units of all texts in order, about ``HELD_TOKENS`` at a time."""
    held, size = [], 0
    for batch in batches:
        for text in batch["text"]:
            held.append(lexicon.read(words_of(text.as_py()))[1].astype(np.int16))
            size += len(held[-1])
            if size >= HELD_TOKENS:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One network from those of ``batches``, each counting by the tokens it has read."""
    total, sums = 0, {}
    for batch in batches:
        for tokens, parts in zip(batch["tokens"].to_pylist(), batch["network"]):
            total += tokens
            for k, v in pickle.loads(parts.as_py()).items():
                sums[k] = sums.get(k, 0) + v.astype(np.float64) * tokens
    if total:
        mean = {k: (v / total).astype(np.float32) for k, v in sums.items()}
        yield record_batch({"tokens": "long", "network": "binary"}, [total], [pickle.dumps(mean)])


def train(training: DataFrame, lexicon: Lexicon) -> Network:
    """A network that has learned from every row of ``training``, where the rows are stored."""
    context, types = training.sparkSession.sparkContext, {"tokens": "long", "network": "binary"}
    words, network = context.broadcast(lexicon), Network.fresh(lexicon.masses)
    for turn in range(ROUNDS):
        start = context.broadcast(network.parts)

        def learned(batches: Iterator[pa.RecordBatch], start=start, rate=0.01 / 2**turn) -> Iterator[pa.RecordBatch]:
            own = Network({k: v.copy() for k, v in start.value.items()})
            tokens = own.learn(joined_units(batches, words.value), rate)
            if tokens:
                yield record_batch(types, [tokens], [pickle.dumps(own.parts)])

        share = training.where(F.pmod(F.xxhash64(F.lit("round"), "doc_id"), F.lit(ROUNDS)) == turn)
        networks = id_and_text(share).mapInArrow(learned, ddl(types))
        few = networks.repartition(16).mapInArrow(averaged, ddl(types)).toArrow()  # at most 16 reach the driver
        for batch in averaged(iter(few.to_batches())):
            network = Network(pickle.loads(batch["network"][0].as_py()))
    return network


def score_documents(docs: DataFrame) -> DataFrame:
    """How probable each text is, to a model that learned from the rows not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training
    rows), ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts
    alone) and ``score`` (that of the recurrent model).  A null or empty text is only
    its end.  Repeated rows are scored, and learned from, each time.
    """
    spark = docs.sparkSession
    rows = id_and_text(docs)
    training = rows.where(~is_held_out(F.col("doc_id")))
    counts_path, parts_path = fresh_dir(spark, "word-counts"), fresh_dir(spark, "document-scores")
    word_counts(training).write.parquet(counts_path)
    counts = spark.read.schema("word binary, count long").parquet(counts_path)
    totals = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    lexicon = lexicon_of(counts)
    shared = spark.sparkContext.broadcast((lexicon, train(training, lexicon)))
    types = {"doc_id": "long", "n_tokens": "long", "n_known": "long", "score": "double", "count_score": "double", "rare": "array<binary>"}

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, network = shared.value
        logs, unit_logs = np.append(np.log10(words.counts + 0.5), 0), np.log10(np.maximum(words.masses, 0.5))
        for batch in batches:
            columns, documents = [], []
            for text in batch["text"]:
                found = words_of(text.as_py())
                places, units, rare = words.read(found)
                documents.append(units)
                shared_unit = units >= CLASSES * CLASS_UNITS - ENDINGS
                inside = logs[places[shared_unit]].sum() - unit_logs[units[shared_unit]].sum()
                seen = len(found) - len(rare) - (words.counts[0] == 0)
                columns.append((len(found), int(seen), inside, float(logs[places].sum()), rare))
            n, known, inside, base, rare = map(list, zip(*columns)) if columns else ([],) * 5
            scores = network.score(documents) + np.array(inside, float)
            yield record_batch(types, batch["doc_id"], n, known, scores.tolist(), base, rare)

    parts = rows.mapInArrow(scored, ddl(types)).withColumn("row", F.monotonically_increasing_id())
    parts.write.parquet(parts_path)  # once, as the row numbers must not change
    parts = spark.read.schema(f"{ddl(types)}, row long").parquet(parts_path)
    rare = (
        parts.select("row", F.explode("rare").alias("word"))
        .groupBy("row", "word")
        .agg(F.count("*").alias("times"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rare_score"),
            F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        )
    )
    of_all = math.log10(totals[0] + 0.5 * (totals[1] + 1))
    rare_score = F.coalesce("rare_score", F.lit(0.0))
    return parts.join(rare, "row", "left").select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(totals[0]).cast("long").alias("train_tokens"),
        (F.col("count_score") + rare_score - F.col("n_tokens") * of_all).alias("base_score"),
        (F.col("score") + rare_score).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihoods of the whole ``documents`` table."""
    return score_documents(load_table(spark, folder, "documents"))
