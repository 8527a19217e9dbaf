import hashlib
import random
import re

import numpy as np

from tickwise.llm.fill_in_middle import SkipList, rearrange, restored, unit_widths

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_hand(doc_id, text):
    """The rearranged text by a plain walk over all units."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_unit_is_found():
    rng = random.Random(3)
    for size in (0, 1, 15, 16, 17, 255, 257, 5000):
        widths = np.array([rng.randint(1, 9) for _ in range(size)], np.int64)
        units = SkipList(widths)
        assert [units.offset(i) for i in range(size + 1)] == [0, *np.cumsum(widths).tolist()]


def test_units_follow_white_space():
    for text in ("", " ", "a", " a", "a ", "a  b\n\n", "\t x y z", "🙂 é\x1c"):
        assert unit_widths(text).tolist() == [len(u) for u in UNIT.findall(text)]


def test_rearranged_and_restored(spark):
    rng = random.Random(4)
    alphabet = ["a", "é", "🙂", "<", "S>", "P", ">", " ", "  ", "\n", "\t", " ", "<M"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", " ", "a<P>b", "x " * 200_000]
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)] + [(7, texts[7], "clash", 0), (None, "no id at all", None, None)]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, form STRING, n INT")
    out = rearrange(table)
    assert out.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    found = out.select("*", restored(out.output, out.form).alias("restored")).collect()
    expected = [(i, *by_hand(i, t), t or "") for i, t, _, _ in rows]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert rearrange(table.limit(0)).collect() == []
