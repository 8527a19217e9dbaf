import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tickwise.llm import phrases
from tickwise.llm.phrases import PhraseTrie, mine

SCHEMA = "doc_id BIGINT, lang STRING, text STRING, n INT, phrase STRING"


def by_hand(rows, least, most):
    """The same report by counting every phrase of every text in one dictionary."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            its = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(its)
            for size in range(1, 5):
                counts[lang].update(tuple(its[i : i + size]) for i in range(len(its) - size + 1))
    out = []
    for lang, seen in counts.items():
        candidates = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            inside = (b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if any(100 * b >= 80 * a for b in inside):
                continue
            score, _, left, right = min((2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def texts(count, seed):
    rng = random.Random(seed)
    vocabulary = ["the", "The", "of", "sea", "é", "É", "x-y", "🙂", "\x1c", "a b", "un", *(f"w{i}" for i in range(12))]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "!"]
    rows = []
    for _ in range(count):
        text = "".join(rng.choice(vocabulary) + rng.choice(marks) for _ in range(rng.randint(0, 60)))
        rows.append((rng.choice(["en", "en", "de", None]), text + " bright red kite" * rng.randint(0, 2)))
    return [*rows, ("en", None), ("en", ""), ("fr", "once"), rows[0], rows[0]]


def found(spark, rows, **options):
    table = spark.createDataFrame([(i, lang, text, 0, "clash") for i, (lang, text) in enumerate(rows)], SCHEMA)
    out = mine(table, **options)
    assert out.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return sorted(map(tuple, out.collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_counting_by_hand(spark, seed):
    rows = texts(250, seed)
    expected = by_hand(rows, 8, 40)
    assert len(expected) > 30 and found(spark, rows, least=8, most=40) == expected


def test_spills_and_long_texts(spark, monkeypatch):
    rows = texts(150, 3)
    rows.append(("en", " ".join(t for _, t in rows if t)))
    expected = by_hand(rows, 8, 40)
    for name, value in {"MOST_ENTRIES": 60, "SORTED_AT_ONCE": 100, "READ_AT_ONCE": 13, "MOST_WORDS": 30, "COUNTED_AT_ONCE": 9, "TEXTS_AT_ONCE": 7}.items():
        monkeypatch.setattr(phrases, name, value)
    table = spark.createDataFrame([(lang, text) for lang, text in rows], "lang STRING, text STRING").coalesce(1)
    counted = mine(table, least=8, most=40)
    assert sorted(map(tuple, counted.collect())) == expected


def test_trie_counts_like_a_dictionary():
    rng = np.random.default_rng(0)
    trie, plain = PhraseTrie(), Counter()
    for _ in range(40):
        codes = rng.integers(1, 4, (2000, 4)) @ (1 << np.array([48, 32, 16, 0]))
        codes += rng.integers(0, 3000, 2000)
        trie.add(*np.unique(codes.astype(np.uint64), return_counts=True))
        plain.update(codes.tolist())
    assert trie.size == len(plain) and any(isinstance(c, PhraseTrie) for c in trie.children.values())
    runs = [trie.spill(len(plain) // 2), trie.spill(0)]
    assert all((np.diff(codes.astype(np.int64)) > 0).all() for codes, _ in runs) and trie.size == 0
    assert {int(c): int(n) for run in runs for c, n in zip(*run, strict=True)} == plain


def test_remembers_frequent_words_only():
    held = phrases.Words(bytes(phrases.MAP_BITS // 8), {})
    its = held.of("en")
    assert not any(its[b"w%d" % i] for i in range(1000)) and list(its) == [phrases.BREAK]


def test_runs_hold_three_bytes_a_phrase():
    held = phrases.Words(b"\xff" * (phrases.MAP_BITS // 8), {})
    batch = pa.record_batch({"lang": ["en"] * 2, "text": [b"a b c. a b", b"b a b"]})
    (run,) = (run for run in phrases.runs(iter([batch]), held, 5) if len(run.codes))
    found = phrases.hash_runs(run, held, 5, 30).to_pylist()
    expected = {(int(key) >> 24, int(key) & 0xFFFFFF): int(n) for keys, _, ns in phrases.dealt(run, held, 5) for key, n in zip(keys, ns, strict=True)}
    assert sorted(expected.values()) == [1, 1, 1, 1, 3]
    assert all(len(row["keys"]) == 3 * len(row["counts"]) for row in found)
    assert {(row["part"], key): n for row in found for key, n in zip(phrases.unpacked(row["keys"]).tolist(), row["counts"], strict=True)} == expected


def test_no_rows(spark):
    assert found(spark, []) == [] and found(spark, [("en", None), (None, "a b")]) == []
