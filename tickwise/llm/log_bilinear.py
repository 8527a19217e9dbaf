"""Texts scored by a log-bilinear language model.

The model gives each token a probability from the token before it, in two steps:
first the class of the token, then the token within its class.  The most frequent
words are classes of their own; all others are grouped by their ending.  Vectors
decide both steps: the word before and each class have one, and so has the word
itself.  In the second step the class most like the word before stands for it.  Every word that the training texts hold
at least `OWN_COUNT` times has vectors of its own, so the model grows with the
corpus; rarer words share those of their ending, by their counts.

What a step's exponentials add up to is summed in full: the classes are few, and
within a class it depends only on the class that stands for the word before.  So the probabilities of all
tokens add up to 1 whatever the size of the vocabulary.

All vectors are learnt by noise-contrastive estimation.  Those of the classes come
first, from a small table of what follows what.  Every other word then learns from
the classes beside it, independently of other words, so Spark deals the words out.
They stay in a table: only the most frequent are sent to the tasks, the rest joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The token that ends every text; no word is empty.
END = b""
#: Words seen at least so often in training have vectors of their own.
OWN_COUNT = 20
#: Classes are numbered: the most frequent words, the end included, then the endings.
CORE_WORDS = 512
ENDINGS = 256
CLASSES = CORE_WORDS + ENDINGS
#: How many times as many neighbours are drawn by frequency alone as were seen.
NOISE = 8
#: About the most words that are sent to every task; the rest are looked up in a join.
SENT_WORDS = 262_144
#: Distinct words, and tokens, that a task gathers before it passes them on.
WORDS_AT_ONCE = 400_000
TOKENS_AT_ONCE = 4_000_000
#: Words that a task learns together.
LEARNT_AT_ONCE = 2_048
UNSEEN = 0.1


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, then the end."""
    return [*(text or b"").lower().split(), END]


def ending(word: bytes) -> int:
    """The class of a word by its last two bytes; that of the end is the first."""
    if not word:
        return 0
    return CORE_WORDS + (word[-1] * 7 + (word[-2] if len(word) > 1 else 0)) % ENDINGS


class Places(dict):
    """Numbers words in the order in which they are first looked up, and notes their classes."""

    def __init__(self, core: dict[bytes, int]) -> None:
        self.core = core
        self.classes: list[int] = []

    def __missing__(self, word: bytes) -> int:
        place = self[word] = len(self)
        known = self.core.get(word)
        self.classes.append(ending(word) if known is None else known)
        return place


def frequent_words(texts: DataFrame) -> dict[bytes, int]:
    """Classes of the end and the most frequent words of all texts (text BINARY)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update((text.as_py() or b"").lower().split())
                if len(seen) > WORDS_AT_ONCE:
                    yield passed_on()
                    seen.clear()
        yield passed_on()

    counts = texts.mapInArrow(counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "word").limit(CORE_WORDS - 1).collect()
    return {word: i for i, word in enumerate([END, *(bytes(r.word) for r in rows)])}


def count_neighbours(texts: DataFrame, core: dict[bytes, int]) -> DataFrame:
    """How often each word of all texts had each class beside it: (word, class, beside ARRAY<SMALLINT>, n ARRAY<INT>).

    In `beside`, classes after the word count from `CLASSES`.  A word has several
    rows, one after the other.  The end comes before a text's first token.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on() -> pa.RecordBatch:
            places, sizes = np.concatenate([np.zeros(0, np.int64), *held]), np.array([len(h) for h in held], np.int64)
            before = np.arange(-1, len(places) - 1)
            ends = np.cumsum(sizes)
            before[ends - sizes] = ends - 1
            classes = np.array(seen.classes, np.int64)[places]
            cells = np.concatenate([places * (2 * CLASSES) + classes[before], places[before] * (2 * CLASSES) + CLASSES + classes])
            cells, n = np.unique(cells, return_counts=True)
            own, beside = np.divmod(cells, 2 * CLASSES)
            own, first = np.unique(own, return_index=True)
            bounds = pa.array(np.append(first, len(cells)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(beside.astype(np.int16))), pa.ListArray.from_arrays(bounds, pa.array(n.astype(np.int32)))]
            words = [pa.array(list(seen), pa.binary()), pa.array(seen.classes, pa.int32())]
            return pa.RecordBatch.from_arrays([*words, *lists], ["word", "class", "beside", "n"])

        seen, held, count = Places(core), [], 0
        for batch in batches:
            for text in batch.column("text"):
                words = tokens(text.as_py())
                held.append(np.fromiter(map(seen.__getitem__, words), np.int64, len(words)))
                count += len(words)
                if count > TOKENS_AT_ONCE or len(seen) > WORDS_AT_ONCE:
                    yield passed_on()
                    seen, held, count = Places(core), [], 0
        if held:
            yield passed_on()

    pairs = texts.mapInArrow(counted, "word binary, class int, beside array<smallint>, n array<int>")
    return pairs.repartition("word").sortWithinPartitions("word").checkpoint()


def class_table(neighbours: DataFrame) -> np.ndarray:
    """How often each class follows each."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            classes, beside, n = batch.columns
            cells = beside.flatten().to_numpy().astype(np.int64) * CLASSES + np.repeat(classes.to_numpy(), beside.value_lengths().to_numpy())
            ahead = cells < len(total)
            np.add.at(total, cells[ahead], n.flatten().to_numpy()[ahead])
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int32)), pa.array(total[pairs])], ["pair", "n"])

    cells = neighbours.select("class", "beside", "n").mapInArrow(counted, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    follows = np.zeros(CLASSES * CLASSES)
    follows[cells["pair"].to_numpy()] = cells["n"].to_numpy()
    return follows.reshape(CLASSES, CLASSES)


def learn_vectors(follows: np.ndarray, size: int = 24, steps: int = 150, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of each class as the one before and the one after, from counts of what followed what.

    The last value of a vector is 1 before and the class's bias after.  The model
    learns to tell the classes that followed from `NOISE` times as many drawn by
    frequency alone.  The expectation over the noise is exact, so that nothing is
    left to chance but the starting vectors, which are fixed by a seed.  Each
    vector is held to zero, and each bias to the frequency, as if by one more sighting.
    """
    rng = np.random.default_rng(0)
    classes = len(follows)
    hold = 1 / max(1, follows.sum())
    follows = follows * hold
    frequency = follows.sum(axis=0) + 1e-9
    frequency /= frequency.sum()
    drawn = NOISE * follows.sum(axis=1, keepdims=True) * frequency
    values = [rng.normal(0, 0.1, (classes, size)), rng.normal(0, 0.1, (classes, size)), np.log(frequency)]
    starts = (0.0, 0.0, values[2])
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        before, after, bias = values
        real = 1 / (1 + np.exp(np.log(NOISE * frequency) - np.clip(before @ after.T + bias, -30, 30)))
        pull = follows * (1 - real) - drawn * real
        for i, slope in enumerate((pull @ after, pull.T @ before, pull.sum(axis=0))):
            slope = slope - hold * (values[i] - starts[i])
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.99 * squares[i] + 0.01 * slope**2
            scale = np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8
            values[i] = values[i] + rate * (1 - step / (steps + 1)) * means[i] / (1 - 0.9**step) / scale
    before, after, bias = values
    return np.column_stack([before, np.ones(classes)]), np.column_stack([after, bias])


def log_totals(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Natural log of what the exponentials of the scores of all `after` add up to, for each of `before`."""
    return np.log(np.exp(np.clip(before @ after.T, -60, 60)).sum(axis=1))


def fit_words(n: np.ndarray, start: np.ndarray, fixed: np.ndarray, frequency: np.ndarray, log_noise: np.ndarray, biased: bool, steps: int = 12, rate: float = 0.3) -> np.ndarray:
    """Vectors of words from how often (`n`) each had each class beside it, beginning at `start`.

    `fixed` has the vectors of the classes, `frequency` how often noise draws them,
    and `log_noise` the log of how often it draws what comes after.  Only the vector
    of what comes after has a bias to learn (`biased`).  A word is held to its start
    as if by one more sighting, so few sightings move it little.
    """
    drawn = n + NOISE * n.sum(axis=1, keepdims=True) * frequency
    pulled = n @ fixed
    shift = np.float32(math.log(NOISE)) + log_noise
    values, means, squares = start, np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        real = drawn / (1 + np.exp(np.minimum(shift - values @ fixed.T, 60)))
        slope = pulled - real @ fixed - (values - start)
        if not biased:
            slope[:, -1] = 0
        means = 0.9 * means + 0.1 * slope
        squares = 0.99 * squares + 0.01 * slope**2
        scale = np.sqrt(squares / (1 - 0.99**step)) + 1e-8
        values = values + np.float32(rate * (1 - step / (steps + 1)) / (1 - 0.9**step)) * means / scale
    return values.astype(np.float32)


def learn_words(neighbours: DataFrame, before: np.ndarray, after: np.ndarray, frequency: np.ndarray) -> DataFrame:
    """Every word with its class, its count and, if it has its own, its vectors: (word, class, like, n, vectors BINARY).

    `vectors` holds the one within the word's class, the one for what follows the
    word, and the log of what the latter's exponentials add up to.  `like` is the
    class whose vector for what follows is nearest to the word's own.
    """
    share = (frequency / frequency.sum()).astype(np.float32)
    before, after = before.astype(np.float32), after.astype(np.float32)

    def learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fitted(words: list[bytes], classes: np.ndarray, n: np.ndarray, beside: np.ndarray) -> pa.RecordBatch:
            own = np.flatnonzero((n >= OWN_COUNT) | (classes < CORE_WORDS))
            kinds, counts = classes[own], n[own].astype(np.float64)
            inner, ahead = after[kinds], before[kinds]
            inner[:, -1] += np.log(counts / frequency[kinds])
            seen = beside[own]
            inner = fit_words(seen[:, :CLASSES], inner, before, share, np.log(counts / frequency.sum()).astype(np.float32)[:, None], biased=True)
            ahead = fit_words(seen[:, CLASSES:], ahead, after, share, np.log(share), biased=False)
            near = np.argmin((before**2).sum(axis=1) - 2 * ahead @ before.T, axis=1)
            like = classes.copy()
            like[own] = np.where(kinds < CORE_WORDS, kinds, near)
            vectors: list[bytes | None] = [None] * len(words)
            for i, row in zip(own.tolist(), np.column_stack([inner, ahead, log_totals(ahead, after)]).astype(np.float32)):
                vectors[i] = row.tobytes()
            columns = [pa.array(words, pa.binary()), pa.array(classes.astype(np.int32)), pa.array(like.astype(np.int32)), pa.array(n.copy()), pa.array(vectors, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["word", "class", "like", "n", "vectors"])

        words: list[bytes] = []
        classes, n = np.zeros((2, 2 * LEARNT_AT_ONCE), np.int64)
        beside = np.zeros((2 * LEARNT_AT_ONCE, 2 * CLASSES), np.float32)
        for batch in batches:
            for start in range(0, batch.num_rows, LEARNT_AT_ONCE):
                names, kinds, places, counts = batch.slice(start, LEARNT_AT_ONCE).columns
                if len(words) > LEARNT_AT_ONCE:
                    # The last word may go on.
                    last = len(words) - 1
                    yield fitted(words[:last], classes[:last], n[:last], beside[:last])
                    classes[0], n[0], beside[0] = classes[last], n[last], beside[last]
                    words, n[1:], beside[1:] = words[last:], 0, 0
                changes = np.ones(len(names), bool)
                changes[1:] = pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False)
                changes[0] = not words or words[-1] != names[0].as_py()
                owner = len(words) - 1 + np.cumsum(changes)
                words += names.filter(pa.array(changes)).to_pylist()
                classes[owner] = kinds.to_numpy()
                owner = np.repeat(owner, places.value_lengths().to_numpy())
                places, counts = places.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy()
                np.add.at(beside.reshape(-1), owner * (2 * CLASSES) + places, counts.astype(np.float32))
                first = places < CLASSES
                np.add.at(n, owner[first], counts[first])
        if words:
            yield fitted(words, classes[: len(words)], n[: len(words)], beside[: len(words)])

    return neighbours.mapInArrow(learnt, "word binary, class int, like int, n bigint, vectors binary").checkpoint()


@dataclass
class Model:
    """What the probabilities of all words need beside the words' own vectors and counts.

    `before` and `after` are the vectors of the classes.  The words of a class
    without own vectors have those in `shared`; `held` is the log10 of their count.
    `within` has the log of what a class's words add up to, by the class that stands for the word before.
    """

    before: np.ndarray
    after: np.ndarray
    shared: np.ndarray
    held: np.ndarray
    within: np.ndarray

    def vectors_of(self, classes: np.ndarray, counts: np.ndarray, vectors: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Vectors of words, those of their class where they have none, and the log10 of each word's part of what it shares."""
        found = self.shared[classes]
        own = np.array([v is not None for v in vectors], bool)
        found[own] = np.frombuffer(b"".join(v for v in vectors if v is not None), np.float32).reshape(-1, found.shape[1])
        return found, np.where(own, 0.0, np.log10(counts + UNSEEN) - self.held[classes])

    def parts(self, vectors: np.ndarray, classes: np.ndarray, previous: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log of each word's probability within its class, after words like the class `previous`, and of that of the class `following` it."""
        size = self.before.shape[1]
        inner = np.einsum("ij,ij->i", vectors[:, :size], self.before[previous]) - self.within[previous, classes]
        ahead = np.einsum("ij,ij->i", vectors[:, size:-1], self.after[following]) - vectors[:, -1]
        return np.where(classes < CORE_WORDS, 0, inner), ahead


def fit_model(words: DataFrame, before: np.ndarray, after: np.ndarray, frequency: np.ndarray) -> Model:
    """Sum up, class by class, the words that `learn_words` returns."""
    held, kinds = np.zeros(CLASSES), np.ones(CLASSES)
    for part, n, size in words.where("vectors IS NULL").groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        held[part], kinds[part] = n, size + 1
    held += UNSEEN * kinds
    before, after = before.astype(np.float32), after.astype(np.float32)
    rest = after.copy()
    rest[:, -1] += np.log(held / frequency)
    size = before.shape[1]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            classes, vectors = batch.column("class").to_numpy(), batch.column("vectors").to_pylist()
            for start in range(0, len(vectors), LEARNT_AT_ONCE):
                some = np.frombuffer(b"".join(vectors[start : start + LEARNT_AT_ONCE]), np.float32).reshape(-1, 2 * size + 1)[:, :size]
                grown = np.exp(np.clip(some @ before.T, -60, 60)).astype(float)
                kinds = classes[start : start + LEARNT_AT_ONCE]
                for part in np.unique(kinds).tolist():
                    totals[part] = totals.get(part, 0) + grown[kinds == part].sum(axis=0)
        columns = [pa.array(list(totals), pa.int32()), pa.array([t.tolist() for t in totals.values()], pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["class", "total"])

    within = np.exp(np.clip(before @ rest.T, -60, 60)).astype(float)
    own = words.where(f"vectors IS NOT NULL AND class >= {CORE_WORDS}").select("class", "vectors").repartition("class")
    for part, total in own.mapInArrow(summed, "class int, total array<double>").collect():
        within[:, part] += total
    shared = np.column_stack([rest, before, log_totals(before, after)]).astype(np.float32)
    return Model(before, after, shared, np.log10(held), np.log(within).astype(np.float32))


def learn(texts: DataFrame) -> tuple[dict[bytes, int], DataFrame, Model]:
    """Classes of the most frequent words of all texts (text BINARY), all words as `learn_words` returns them, and the model."""
    core = frequent_words(texts)
    neighbours = count_neighbours(texts, core)
    follows = class_table(neighbours)
    before, after = learn_vectors(follows)
    frequency = follows.sum(axis=0) + UNSEEN
    words = learn_words(neighbours, before, after, frequency)
    return core, words, fit_model(words, before, after, frequency)


def most_frequent(words: DataFrame, most: int) -> Column:
    """Whether a word is sent to every task: the most frequent classes always, others by count, about `most` in all.

    Words of about equal count stay together.
    """
    band = F.floor(F.log2("n") * 16)
    total, least = 0, math.inf
    for value, size in words.groupBy(band.alias("band")).count().orderBy(F.desc("band")).collect():
        total += size
        if total > most:
            break
        least = value
    core = F.col("class") < CORE_WORDS
    return core | (band >= least) if least < math.inf else core


def score(
    documents: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text", sent_words: int = SENT_WORDS
) -> DataFrame:
    """Log-probabilities of every whole text, learning from the rows where `training` is true.

    Returns one row per input row: the id, `training`, `n_tokens` (words and the
    end), `n_known` (tokens that the training texts hold), `train_tokens`,
    `base_score` (log10 by word counts alone, with 0.1 added to each count) and
    `score` (log10 by the model).  A null text is empty, a null `training` is
    false.  Without training rows every token is unseen and both scores are 0.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(
        F.col(id_column).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text_column).cast("binary").alias("text")
    )
    _, known, model = learn(texts.where("training").select("text"))
    all_tokens, distinct = known.select(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    base = math.log10(all_tokens + UNSEEN * (distinct + 1))

    is_sent = most_frequent(known, sent_words)
    sent = known.where(is_sent).toArrow()
    places = {word: i for i, word in enumerate(sent["word"].to_pylist())}
    # The last place is that of all words that weren't sent, for which their ending stands; what it adds is left out.
    sent_classes, likes, counts = np.append(sent["class"].to_numpy(), 0), np.append(sent["like"].to_numpy(), 0), np.append(sent["n"].to_numpy(), 0)
    vectors, shares = model.vectors_of(sent_classes, counts, [*sent["vectors"].to_pylist(), None])
    logs = np.log10(counts + UNSEEN)
    # Most tokens are classes of their own: what follows them is looked up.
    follows = np.zeros((CORE_WORDS, CLASSES), np.float32)
    alone = np.flatnonzero(sent_classes[:-1] < CORE_WORDS)
    follows[sent_classes[alone]] = vectors[alone, model.before.shape[1] : -1] @ model.after.T - vectors[alone, -1:]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and one for each word in it that wasn't sent, with the classes beside it."""
        part, number = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows, sums, others, beside = batch.slice(start, 256), [], [], []
                for text in rows.column("text"):
                    words = tokens(text.as_py())
                    at = np.fromiter(map(places.get, words, repeat(-1)), np.int64, len(words))
                    absent, classes, like = np.flatnonzero(at < 0), sent_classes[at], likes[at]
                    others.append([words[i] for i in absent.tolist()])
                    classes[absent] = like[absent] = [ending(word) for word in others[-1]]
                    previous, following = np.roll(like, 1), np.roll(classes, -1)
                    beside.append(np.stack([classes, previous, following])[:, absent])
                    core, grouped = classes < CORE_WORDS, np.flatnonzero((classes >= CORE_WORDS) & (at >= 0))
                    inner, ahead = model.parts(vectors[at[grouped]], classes[grouped], previous[grouped], following[grouped])
                    fit = float(follows[classes[core], following[core]].sum(dtype=float) + (inner + ahead).sum(dtype=float))
                    by_count = float(logs[at].sum() - logs[-1] * len(absent)) - base * len(at)
                    sums.append((len(at), len(at) - len(absent), by_count, fit / math.log(10) + float(shares[at[grouped]].sum())))
                # First the texts' own values, then the words.
                count, owner = len(sums), np.arange(len(sums))
                owner = np.concatenate([owner, np.repeat(owner, [len(o) for o in others])])
                blank = np.arange(len(owner)) < count
                columns = {"row": pa.array(part + number + owner), "word": pa.array(chain(repeat(None, count), *others), pa.binary())}
                near = np.concatenate([np.zeros((3, count), np.int64), *beside], axis=1).astype(np.int32)
                columns |= {name: pa.array(values, mask=blank) for name, values in zip(("class", "previous", "following"), near)}
                at = pa.array(owner, mask=~blank)
                for i, (name, kind) in enumerate((("n_tokens", pa.int64()), ("n_known", pa.int64()), ("by_count", pa.float64()), ("by_model", pa.float64()))):
                    columns[name] = pa.array([s[i] for s in sums], kind).take(at)
                columns |= {"id": rows.column("id").take(at), "training": rows.column("training").take(at)}
                number += count
                yield pa.RecordBatch.from_pydict(columns)

    @F.arrow_udf("double")
    def joined(vectors: pa.Array, seen: pa.Array, classes: pa.Array, previous: pa.Array, following: pa.Array) -> pa.Array:
        """The model's log10 for a word that wasn't sent; 0 without a word."""
        classes, previous, following = (x.fill_null(0).to_numpy(zero_copy_only=False) for x in (classes, previous, following))
        own, share = model.vectors_of(classes, seen.to_numpy(zero_copy_only=False), vectors.to_pylist())
        inner, ahead = model.parts(own, classes, previous, following)
        return pa.array(np.where(classes < CORE_WORDS, 0, (inner + ahead).astype(float) / math.log(10) + share))

    found = texts.mapInArrow(
        scored,
        "row bigint, word binary, class int, previous int, following int, "
        f"n_tokens bigint, n_known bigint, by_count double, by_model double, id {id_type}, training boolean",
    ).withColumn("word", F.col("word").cast("string"))
    # As a string the word doesn't match how `known` was placed, so both sides
    # shuffle, and Spark can split the partition of a word that is everywhere.
    rest = known.where(~is_sent).select(F.col("word").cast("string").alias("word"), F.col("n").alias("seen"), "vectors")
    count = F.coalesce("seen", F.lit(0))
    log = F.when(F.col("word").isNull(), 0.0).otherwise(F.log10(count + F.lit(UNSEEN)))
    whole = (
        found.join(rest, "word", "left")
        .withColumn("fit", joined("vectors", count, "class", "previous", "following"))
        .groupBy("row")
        .agg(
            F.max("id").alias("id"),
            F.max("training").alias("training"),
            F.sum("n_tokens").alias("n_tokens"),
            (F.sum("n_known") + F.count("seen")).alias("n_known"),
            (F.sum("by_count") + F.sum(log)).alias("base_score"),
            (F.sum("by_model") + F.sum("fit")).alias("score"),
        )
    )
    return whole.select(
        F.col("id").alias(id_column),
        "training",
        "n_tokens",
        "n_known",
        F.lit(all_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        F.when(F.lit(all_tokens) > 0, F.col("score")).otherwise(0.0).alias("score"),
    )
