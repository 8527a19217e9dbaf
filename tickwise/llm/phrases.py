"""Phrases of two to four words that stand together more often than their parts suggest.

Each task counts phrases in a trie over word ids.  Its leaves are hash containers;
one that grows large bursts into a level of its own.  When the trie is full, whole
subtrees leave it as sorted runs, and the runs of each prefix are merged.

Most phrases are rare, and their text would fill the disks.  So the runs hold hashes
only.  Those that are frequent make up a bitmap of fixed size, and a second pass counts
the phrases in it by their text.  Before both, a map of frequent words leaves out all
phrases with a rare one.  A rare word or phrase that shares a frequent one's bit
costs some work but changes nothing.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONGEST = 4
#: A phrase is a number with 16 bits for each word's id; id 0 stands for none.
WORD_BITS = 16
MOST_IDS = (1 << WORD_BITS) - 1
#: Frequent words that a task remembers before it begins anew.
MOST_WORDS = 500_000
#: Bits of the maps of frequent words and phrases (16 MB each); with more of them than this, the maps save less work.
MAP_BITS = 1 << 27
#: Bits of a phrase's hash within its part.  They fill three bytes.
KEY_BITS = 24
#: The runs of a prefix are cut so that no part has much more than one in so many of all words.
SLICES = 2000
#: Words of all texts for each part in which runs are merged.
PART_WORDS = 500_000
#: Entries at which a hash container bursts, and at which half of the trie is spilled.
BURST = 4096
MOST_ENTRIES = 500_000
#: Words whose phrases are sorted together, and the most of one text that are read at once.
SORTED_AT_ONCE = 500_000
READ_AT_ONCE = 30_000
#: Phrases that are turned into text at once.
TEXTS_AT_ONCE = 100_000
#: Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 400_000

#: Stands between pieces of text; no UTF-8 text holds this byte.
BREAK = b"\xff"
PIECE_ENDS = bytes.maketrans(b".,;:!?\n\v\f\r", BREAK * 10)


def words(text: bytes | None) -> list[bytes]:
    """Words of a text, with A-Z in lower case and a break where a piece ends."""
    return (text or b"").lower().translate(PIECE_ENDS).replace(BREAK, b" \xff ").split()


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, n) over all texts in (lang STRING, text BINARY)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on() -> Iterator[pa.RecordBatch]:
            for lang, its in seen.items():
                its.pop(BREAK, None)
                columns = [pa.array([lang] * len(its), pa.string()), pa.array(its, pa.binary()).cast(pa.string()), pa.array(its.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])
            seen.clear()

        seen: dict[str, Counter] = defaultdict(Counter)
        held = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                held -= len(seen[lang])
                seen[lang].update(words(text.as_py()))
                held += len(seen[lang])
                if held > COUNTED_AT_ONCE:
                    yield from passed_on()
                    held = 0
        yield from passed_on()

    return texts.mapInArrow(counted, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))


class PhraseTrie:
    """How often each phrase was seen.  A child, by the word at this level, is a hash container or another trie."""

    def __init__(self, level: int = 0) -> None:
        self.level, self.size, self.children = level, 0, {}

    def add(self, codes: np.ndarray, counts: np.ndarray) -> None:
        """Count phrases, given once each and in order."""
        heads = codes >> np.uint64(WORD_BITS * (LONGEST - 1 - self.level))
        starts = np.flatnonzero(np.diff(heads, prepend=~heads[:1]))
        bounds = [*starts.tolist(), len(codes)]
        phrases, numbers = codes.tolist(), counts.tolist()
        for head, low, high in zip(heads[starts].tolist(), bounds, bounds[1:]):
            child = self.children.get(head)
            if child is None:
                child = self.children[head] = {}
            before = size_of(child)
            if isinstance(child, PhraseTrie):
                child.add(codes[low:high], counts[low:high])
            else:
                for i in range(low, high):
                    child[phrases[i]] = child.get(phrases[i], 0) + numbers[i]
                if len(child) > BURST and self.level < LONGEST - 2:
                    self.children[head] = PhraseTrie(self.level + 1)
                    self.children[head].add(*in_order([child]))
            self.size += size_of(child) - before

    def containers(self) -> Iterator[dict[int, int]]:
        for child in self.children.values():
            if isinstance(child, PhraseTrie):
                yield from child.containers()
            else:
                yield child

    def spill(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Take out the largest subtrees, until at most `most` entries stay, as one sorted run."""
        taken = []
        for head in sorted(self.children, key=lambda h: -size_of(self.children[h])):
            if self.size <= most:
                break
            child = self.children.pop(head)
            self.size -= size_of(child)
            taken += child.containers() if isinstance(child, PhraseTrie) else [child]
        return in_order(taken)


def size_of(child: PhraseTrie | dict) -> int:
    return child.size if isinstance(child, PhraseTrie) else len(child)


def in_order(containers: list[dict[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    size = sum(map(len, containers))
    codes = np.fromiter((code for c in containers for code in c), np.uint64, size)
    counts = np.fromiter((n for c in containers for n in c.values()), np.int64, size)
    order = np.argsort(codes)
    return codes[order], counts[order]


class Words:
    """Places in lists of the frequent words that a task has met since it last began anew; 0 for rare words and breaks."""

    def __init__(self, frequent: bytes, slices: dict[tuple[str, str], int]) -> None:
        self.frequent, self.all_slices = frequent, slices
        self.begin()

    def begin(self) -> None:
        self.words, self.langs, self.hashes, self.slices = [b""], [""], array("Q", [0]), array("Q", [1])
        self.by_lang: dict[str, dict[bytes, int]] = {}

    def of(self, lang: str) -> dict[bytes, int]:
        """A mapping that gives each word of a language its place."""
        if lang not in self.by_lang:
            self.by_lang[lang] = _Places(self, lang)
        return self.by_lang[lang]


class _Places(dict):
    """Rare words are looked up each time: there are too many of them to remember."""

    def __init__(self, owner: Words, lang: str) -> None:
        self.owner, self.lang, self.seed = owner, lang, xxhash.xxh64_intdigest(lang, seed=42)
        self[BREAK] = 0

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word, seed=self.seed)
        bit, held = value % MAP_BITS, self.owner
        if not held.frequent[bit >> 3] >> (bit & 7) & 1:
            return 0
        self[word] = len(held.words)
        held.words.append(word)
        held.langs.append(self.lang)
        held.hashes.append(value >> 32)
        held.slices.append(held.all_slices.get((self.lang, word.decode()), 1))
        return self[word]


@dataclass
class Run:
    """Phrases in order with their counts, and the place in `Words` of each word id."""

    codes: np.ndarray
    counts: np.ndarray
    places: np.ndarray

    def beginnings(self) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """Of each length from two words on, the phrases that the run's phrases are or begin with: places of their words, and counts."""
        for length in range(2, LONGEST + 1) if len(self.codes) else ():
            starts_with = self.codes >> np.uint64(WORD_BITS * (LONGEST - length))
            starts = np.flatnonzero(np.diff(starts_with, prepend=~starts_with[:1]))
            n, phrases = np.add.reduceat(self.counts, starts), starts_with[starts]
            whole = (phrases & np.uint64(MOST_IDS)) > 0
            ids = [(phrases[whole] >> np.uint64(WORD_BITS * i) & np.uint64(MOST_IDS)).astype(np.int64) for i in range(length)]
            yield [self.places[i] for i in reversed(ids)], n[whole]


def mix(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hash of phrases with one more word."""
    return hashes * np.uint64(31) + following


def keyed(first: np.ndarray, slices: np.ndarray, mixed: np.ndarray, parts: int) -> np.ndarray:
    """The part of each phrase, followed by `KEY_BITS` bits of its hash.

    A phrase belongs to the part of its first word; common first words have several.
    Which of them it is must not follow from the bits that are kept.
    """
    piece = (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % slices
    return (first + piece) % np.uint64(parts) << np.uint64(KEY_BITS) | mixed & np.uint64((1 << KEY_BITS) - 1)


def dealt(run: Run, held: Words, parts: int) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
    """The key (see `keyed`), words' places and count of each phrase of a run, by length."""
    hashes, slices = np.array(held.hashes, np.uint64), np.array(held.slices, np.uint64)
    for its, n in run.beginnings():
        yield keyed(hashes[its[0]], slices[its[0]], reduce(mix, (hashes[w] for w in its)), parts), its, n


def cut_by_part(part: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct parts of a sorted column, and where each begins and the last one ends."""
    its, starts = np.unique(part, return_index=True)
    return pa.array(its.astype(np.int32)), np.append(starts, len(part)).astype(np.int32)


def hash_runs(run: Run, held: Words, parts: int, least: int) -> pa.RecordBatch:
    """A row for each part with the sorted hashes (three bytes each) of its phrases and their counts (up to `least`)."""
    keys, numbers = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for its, _, n in dealt(run, held, parts):
        keys.append(its)
        numbers.append(n)
    key = np.concatenate(keys)
    order = np.argsort(key)
    key, n = key[order], np.minimum(np.concatenate(numbers)[order], least).astype(np.min_scalar_type(least))
    part, bounds = cut_by_part(key >> np.uint64(KEY_BITS))

    def packed(values: np.ndarray, width: int) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(bounds * np.int32(width)), pa.py_buffer(values)])

    kept = np.ascontiguousarray(key.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3])
    return pa.RecordBatch.from_arrays([part, packed(kept, 3), packed(n, n.itemsize)], ["part", "keys", "counts"])


def unpacked(keys: bytes) -> np.ndarray:
    """The numbers of three bytes each that `hash_runs` has written."""
    out = np.zeros((len(keys) // 3, 4), np.uint8)
    out[:, :3] = np.frombuffer(keys, np.uint8).reshape(-1, 3)
    return out.view("<u4").ravel()


def text_runs(run: Run, held: Words, parts: int) -> Iterator[pa.RecordBatch]:
    """A row for each part with its phrases, their languages and counts.

    Phrases are put in order as numbers, and only some parts at a time become text.
    """
    keys, places, numbers = [np.zeros(0, np.uint64)], [np.zeros((LONGEST, 0), np.uint32)], [np.zeros(0, np.int64)]
    for key, its, n in dealt(run, held, parts):
        keys.append(key >> np.uint64(KEY_BITS))
        places.append(np.zeros((LONGEST, len(n)), np.uint32))
        places[-1][: len(its)] = its
        numbers.append(n)
    part = np.concatenate(keys)
    order = np.argsort(part, kind="stable")
    places, numbers = np.concatenate(places, axis=1)[:, order], np.concatenate(numbers)[order]
    part, bounds = cut_by_part(part[order])

    # Null where a phrase has no further word, so that it adds nothing to the text.
    texts, langs = pa.array([None, *held.words[1:]], pa.binary()).cast(pa.string()), pa.array(held.langs)
    cuts = np.unique(np.append(np.searchsorted(bounds, np.arange(0, len(numbers), TEXTS_AT_ONCE)), len(part))).tolist()
    for first, last in zip(cuts, cuts[1:]):
        low, high = bounds[first], bounds[last]
        its = [pa.array(words) for words in places[:, low:high]]
        phrases = pc.binary_join_element_wise(*(texts.take(words) for words in its), " ", null_handling="skip")
        values = [langs.take(its[0]), phrases, pa.array(numbers[low:high])]
        lists = [pa.ListArray.from_arrays(pa.array(bounds[first : last + 1] - low), v) for v in values]
        yield pa.RecordBatch.from_arrays([part[first:last], *lists], ["part", "lang", "phrase", "n"])


def runs(batches: Iterator[pa.RecordBatch], held: Words, parts: int, known: bytes | None = None) -> Iterator[Run]:
    """Sorted runs of the phrases in texts and their counts.  From each word on, the longest phrase stands for all that begin it.

    With a map of `known` phrases, a phrase goes on only as long as the map has it.
    """
    trie, read, again = PhraseTrie(), array("I"), []
    # Only words in phrases get an id in the trie.
    places, ids = [0], np.zeros(0, np.uint16)

    def spilled(most: int) -> Run:
        run = Run(*trie.spill(most), np.array(places))
        if not most:
            del places[1:]
            ids[:] = 0
        return run

    def count(phrases: np.ndarray) -> Iterator[Run]:
        """Move phrases, given as columns of places, into the trie."""
        used = np.zeros(len(held.words), bool)
        used[phrases] = True
        used[0] = False
        if np.count_nonzero(used) > MOST_IDS:
            middle = phrases.shape[1] // 2
            yield from count(phrases[:, :middle])
            yield from count(phrases[:, middle:])
            return
        if len(places) + np.count_nonzero(new := used & (ids == 0)) > MOST_IDS:
            yield spilled(0)
            new = used
        new = np.flatnonzero(new)
        ids[new] = np.arange(len(places), len(places) + len(new))
        places.extend(new.tolist())
        code = reduce(lambda code, word: code << np.uint64(WORD_BITS) | ids[word], phrases, np.zeros(phrases.shape[1], np.uint64))
        trie.add(*np.unique(code, return_counts=True))
        if trie.size > MOST_ENTRIES:
            yield spilled(MOST_ENTRIES // 2)

    def sort_in() -> Iterator[Run]:
        """Count the phrases in what was read."""
        nonlocal ids
        ids = np.append(ids, np.zeros(len(held.words) - len(ids), np.uint16))
        found, size = np.append(np.frombuffer(read, np.uint32), np.zeros(LONGEST, np.uint32)), len(read)
        hashes, slices = np.array(held.hashes, np.uint64)[found], np.array(held.slices, np.uint64)[found[:size]]
        phrases, mixed, there = [found[:size]], hashes[:size], found[:size] > 0
        there[again] = False
        for length in range(1, LONGEST):
            following, mixed = found[length : size + length], mix(mixed, hashes[length : size + length])
            there = there & (following > 0)
            if known:
                there &= has(known, keyed(hashes[:size], slices, mixed, parts))
            phrases.append(following * there)
        yield from count(np.stack(phrases)[:, phrases[1] > 0])
        del read[:], again[:]

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            its = words(text.as_py())
            for start in range(0, len(its), READ_AT_ONCE):
                # The last words of a part begin no phrase here, but are read again with the next.
                part = its[start : start + READ_AT_ONCE + LONGEST - 1]
                read.extend(map(held.of(lang).__getitem__, part))
                again.extend(range(len(read) - max(0, len(part) - READ_AT_ONCE), len(read)))
                read.append(0)
                if len(read) > SORTED_AT_ONCE:
                    yield from sort_in()
                if len(held.words) > MOST_WORDS:
                    yield from sort_in()
                    yield spilled(0)
                    held.begin()
                    ids = ids[:0]
    yield from sort_in()
    yield spilled(0)


def has(known: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether a map has the bit of each key."""
    place = keys % np.uint64(MAP_BITS)
    return np.frombuffer(known, np.uint8)[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def bitmap(places: DataFrame) -> bytes:
    """A map with the bits of (place) set, of `MAP_BITS` bits however many rows there are."""
    place = F.col("place") + 1
    blocks = places.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = bytearray(MAP_BITS // 8)
    for block, bits in blocks.toLocalIterator():
        out[(block - 1) * len(bits) : block * len(bits)] = bits
    return bytes(out)


def frequent_phrases(texts: DataFrame, frequent: bytes, slices: dict[tuple[str, str], int], parts: int, least: int) -> DataFrame:
    """(place) in a map of each phrase with a count of `least` or more, and of few others, whose hashes add up to as much."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Words(frequent, slices)
        for run in runs(batches, held, parts):
            yield hash_runs(run, held, parts, least)

    def merged(table: pa.Table) -> pa.Table:
        keys, counts = (b"".join(table[name].to_pylist()) for name in ("keys", "counts"))
        keys, counts = unpacked(keys), np.frombuffer(counts, np.min_scalar_type(least))
        order = np.argsort(keys, kind="stable")
        keys, starts = np.unique(keys[order], return_index=True)
        keys = keys[np.add.reduceat(counts[order], starts, dtype=np.int64) >= least]
        places = (table["part"][0].as_py() << KEY_BITS | keys.astype(np.int64)) % MAP_BITS
        return pa.table({"place": pa.array(places.astype(np.int32))})

    return texts.mapInArrow(counted, "part int, keys binary, counts binary").groupBy("part").applyInArrow(merged, "place int")


def count_phrases(texts: DataFrame, frequent: bytes, slices: dict[tuple[str, str], int], parts: int, least: int, known: bytes) -> DataFrame:
    """(lang, phrase, n) of all phrases with a count of `least` or more; the map `known` has these, and `frequent` their words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Words(frequent, slices)
        for run in runs(batches, held, parts, known):
            yield from text_runs(run, held, parts)

    def merged(table: pa.Table) -> pa.Table:
        phrases = pa.table({name: pc.list_flatten(table[name]) for name in ("lang", "phrase", "n")})
        total = phrases.group_by(["lang", "phrase"]).aggregate([("n", "sum")]).rename_columns(["lang", "phrase", "n"])
        return total.filter(pc.greater_equal(total["n"], least))

    lists = texts.mapInArrow(counted, "part int, lang array<string>, phrase array<string>, n array<bigint>")
    return lists.groupBy("part").applyInArrow(merged, "lang string, phrase string, n bigint")


def wide(number: Column | str) -> Column:
    """A 64-bit number as a decimal, so that products and sums stay exact."""
    return (F.col(number) if isinstance(number, str) else number).cast("decimal(20,0)")


def weakest_cut(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """Each phrase of (lang, phrase, a) with `l` and `r`, the counts of its two sides, and `score` at its lowest-scoring cut."""
    words = F.split("phrase", " ")
    cut = phrases.select("*", words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    sides = cut.select(
        "lang",
        "phrase",
        "a",
        "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"),
    )
    for side, n in (("left", "l"), ("right", "r")):
        sides = sides.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    score = F.expr("(CAST(a AS DECIMAL(20,0)) * 2000000) div (CAST(l AS DECIMAL(20,0)) + CAST(r AS DECIMAL(20,0)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return sides.groupBy("lang", "phrase").agg(F.first("a").alias("a"), lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine(
    documents: DataFrame, least: int = 30, covered: int = 80, most: int = 2000, lang_column: str = "lang", text_column: str = "text"
) -> DataFrame:
    """The `most` best phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase has two to four words of one piece; pieces end at `.,;:!?` and line
    ends.  `a` is its count, at least `least`.  Cut in two, its parts have the
    counts `l` and `r`, and it scores floor(2,000,000 a / (l + r)); the
    lowest-scoring cut counts, the earliest on ties.  A phrase is left out if a
    longer one that holds it has `covered` percent of its count or more.  The order is
    by score, then `a`, both descending, then the phrase.  `n` counts all words of
    the language.  A null language is `und`, a null text empty; repeated rows
    count each time.
    """
    texts = documents.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).cast("binary").alias("text"))
    # Rare words only add to their language's total.
    kept = (
        count_words(texts)
        .groupBy("lang", F.when(F.col("n") >= least, F.col("word")).alias("phrase"))
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    frequent = kept.where("phrase IS NOT NULL")
    totals = kept.groupBy("lang").agg(F.sum("n").alias("total"))
    total = kept.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    its = bitmap(frequent.select(F.pmod(F.xxhash64("lang", "phrase"), F.lit(MAP_BITS)).alias("place")))
    # At most `SLICES` words can have such a part of all.
    common = frequent.where(F.col("n") > total // SLICES).select("lang", "phrase", "n").collect()
    slices = {(lang, word): n * SLICES // total + 1 for lang, word, n in common}

    dealing = its, slices, total // PART_WORDS + 1, least
    phrases = count_phrases(texts, *dealing, bitmap(frequent_phrases(texts, *dealing))).checkpoint()
    candidates = phrases.withColumnRenamed("n", "a")
    scored = weakest_cut(candidates, phrases.unionByName(frequent))
    words = F.split("phrase", " ")
    inside = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), long -> "
        "transform(sequence(1, size(words) - long + 1), i -> array_join(slice(words, i, long), ' '))))"
    )
    holding = phrases.select("lang", "n", words.alias("words")).where(F.size("words") > 2).select("lang", F.explode(inside).alias("phrase"), "n")
    covers = holding.groupBy("lang", "phrase").agg(F.max("n").alias("cover"))
    alone = F.coalesce(wide("cover") * 100 < wide("a") * covered, F.lit(True))
    left = scored.join(covers, ["lang", "phrase"], "left").where(alone).drop("cover")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    some = left.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= most)
    best = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
