import random

import pytest

from tickwise.llm.components import connected_components
from tickwise.llm.simhash import near_duplicates, near_pairs, simhash

SCHEMA = "doc_id BIGINT, text STRING, fp STRING, id INT"


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def smallest_reachable(nodes, edges):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            small = min(low[a], low[b])
            changed |= low[a] != small or low[b] != small
            low[a] = low[b] = small
    return low


def test_near_pairs_equal_brute_force(spark):
    rng = random.Random(5)
    values = {0, (1 << 64) - 1, 1, 3, 7, 15}
    for _ in range(40):
        centre = rng.getrandbits(64)
        values.add(centre)
        for _ in range(6):
            other = centre
            for _ in range(rng.randint(1, 5)):
                other ^= 1 << rng.randrange(64)
            values.add(other)
    expected = {
        tuple(sorted((signed(a), signed(b)))) for a in values for b in values if a != b and (a ^ b).bit_count() <= 3
    }
    frame = spark.createDataFrame([(signed(v),) for v in values], "fp BIGINT")
    found = [(r.a, r.b) for r in near_pairs(frame).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    with pytest.raises(ValueError):
        near_pairs(frame, 4)


@pytest.mark.parametrize("size", [0, 1, 60])
def test_components_of_chains_and_random_graphs(spark, size):
    rng = random.Random(size)
    edges = [(i, i + 1) for i in range(size)]
    edges += [(rng.randint(1000, 1040), rng.randint(1000, 1040)) for _ in range(size // 2)] + edges[:3]
    rows = connected_components(spark.createDataFrame([*edges, (None, 5)], "a BIGINT, b BIGINT")).collect()
    root = {r.node: r.root for r in rows}
    low = smallest_reachable({n for e in edges for n in e}, edges)
    joined = {n for a, b in edges if a != b for n in (a, b)}
    assert len(rows) == len(root) and joined <= set(root)
    for a in joined:
        for b in joined:
            assert (root[a] == root[b]) == (low[a] == low[b])


def test_groups_equal_brute_force_and_odd_texts(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(300)]
        texts += [" ".join(base), " ".join(base).upper(), "\t".join(base[:-1] + ["changed"])]
    texts += [None, "", " \n\x0b", "one", "One two", "ONE", "x y z", "İ ſ", "a " * 50_000]
    rows = [(i * 3, t, "clash", i) for i, t in enumerate(texts)]
    rows.append(rows[0])
    prints = {i: simhash(t.encode() if t is not None else None) for i, t, *_ in rows}
    edges = [(a, b) for a in prints for b in prints if ((prints[a] ^ prints[b]) % (1 << 64)).bit_count() <= 3]
    low = smallest_reachable(prints, edges)
    out = near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert out.columns == ["doc_id", "fingerprint", "component_id"]
    found = sorted(tuple(r) for r in out.collect())
    assert found == sorted((i, f"{prints[i] % (1 << 64):016x}", low[i]) for i, *_ in rows)
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_simhash_counts_every_bit():
    import xxhash

    words = "The quick brown fox jumps over the quick brown fox".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash("The quick brown fox jumps over the quick brown fox".encode()) % (1 << 64) == expected
