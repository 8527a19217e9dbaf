import random
import re

import pytest

from tickwise.llm.decontaminate import find, remove_contaminated

DOCUMENTS = "doc_id BIGINT, text STRING, item_id INT, items STRING"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items):
    here, hit, found = words(text), set(), set()
    for item, passage in items:
        its = words(passage)
        size = min(10, len(its))
        for start in range(len(its) - size + 1 if its else 0):
            for at in range(len(here) - size + 1):
                if here[at : at + size] == its[start : start + size]:
                    hit |= set(range(at, at + size))
                    found.add(item)
    return len(here), len(hit), found


@pytest.mark.parametrize("block", [120, 500_000])
def test_equals_brute_force(spark, block):
    rng = random.Random(4)
    vocabulary = ["a", "b", "the", "É", "é", "x1", "İz", "of"]
    speech = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, speech(rng.randint(11, 25))) for i in range(6)]
    items += [(10, "The x1"), (11, "of"), (12, "b É-the a"), (13, None), (14, "..."), (15, items[0][1]), (15, items[0][1]), (16, speech(9))]
    texts = [speech(40) for _ in range(10)] + [None, "", "!!", "of", "b É the"]
    texts += [f"{speech(5)}, {items[i][1].replace(' ', '... ').upper().replace('É', 'É')}! {speech(3)}" for i in range(4)]
    texts += [items[0][1] + " " + items[0][1], "the " * 3000 + items[1][1]]
    rows = [(i, t, 1, "clash") for i, t in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[-1]], DOCUMENTS)
    found = find(documents, spark.createDataFrame(items, "item_id INT, text STRING"), block_shingles=block)
    assert found.columns == ["doc_id", "n_words", "n_hit", "items"]
    got = found.collect()
    assert len(got) == len(rows) + 1
    for row in got:
        assert (row.n_words, row.n_hit, set(row["items"])) == brute_force(texts[row.doc_id], items)
        assert len(row["items"]) == len(set(row["items"]))


def test_clean_documents_stay(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    rows = [(1, f"before {passage} after", 0, "x"), (2, "w0 w1 w2 and w5 w6", 0, "x"), (3, None, 0, None), (None, "clean", 0, None)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    benchmark = spark.createDataFrame([(1, passage)], "item_id INT, text STRING")
    left = remove_contaminated(documents, benchmark)
    assert left.columns == documents.columns and sorted(r.doc_id or 0 for r in left.collect()) == [0, 2, 3]
    assert remove_contaminated(documents, benchmark.limit(0)).count() == 4
    assert find(documents.limit(0), benchmark).collect() == []
