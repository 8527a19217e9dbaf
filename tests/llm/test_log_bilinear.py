import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm.log_bilinear import CORE_WORDS, ENDINGS, learn, score, tokens

SCHEMA = "doc_id BIGINT, text STRING, score STRING, n INT"


def sentences(count):
    """Invented sentences in which each word decides which words may follow."""
    rng = random.Random(count)
    for _ in range(count):
        word, text = rng.randrange(40), []
        for _ in range(30):
            text.append(f"word{word}")
            word = (word * 3 + rng.randrange(3)) % 40
        yield " ".join(text) + f" rare{rng.randrange(10**6)}"


@pytest.mark.parametrize("sent", [5, 100_000])
def test_counts_equal_brute_force_and_the_model_beats_them(spark, sent):
    texts = [*sentences(200), None, "", "\t", "WORD1 word1 é É new" + " word2" * 3000]
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)]
    out = score(spark.createDataFrame([*rows, rows[3]], SCHEMA), F.col("doc_id") % 10 != 0, sent_words=sent)
    assert out.columns == ["doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    seen = Counter(w for i, t, *_ in [*rows, rows[3]] if i % 10 for w in tokens(t and t.encode()))
    total, distinct = sum(seen.values()), len(seen)
    found = out.collect()
    assert sorted(r.doc_id for r in found) == sorted([*range(len(rows)), 3])
    gains = []
    for row in found:
        words = tokens((texts[row.doc_id] or "").encode())
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (row.training, row.n_tokens, row.n_known, row.train_tokens) == (
            row.doc_id % 10 != 0, len(words), sum(w in seen for w in words), total
        )
        assert row.base_score == pytest.approx(base) and row.score < 0
        if row.doc_id % 10 == 0 and row.doc_id < 200:
            gains.append(row.score - row.base_score)
    assert min(gains) > 5


def test_probabilities_of_a_large_vocabulary_add_up_to_one(spark):
    """5,000 invented words with own vectors, some rare ones, and an unseen word for each ending."""
    rng = random.Random(3)
    names = [f"w{i}" for i in range(5_000)] * 24
    rng.shuffle(names)
    texts = [(" ".join([*names[i : i + 60], f"rare{i}"]).encode(),) for i in range(0, len(names), 60)]
    _, words, model = learn(spark.createDataFrame(texts, "text BINARY"))
    rows = words.collect()
    assert sum(r.vectors is not None for r in rows) > 5_000 and any(r.vectors is None for r in rows)
    unseen = list(range(CORE_WORDS, CORE_WORDS + ENDINGS))
    classes = np.array([r["class"] for r in rows] + unseen)
    vectors, shares = model.vectors_of(classes, np.array([r.n for r in rows] + [0] * ENDINGS), [r.vectors for r in rows] + [None] * ENDINGS)
    for i in (0, 1, 2_500, len(rows) - 1, len(rows)):
        before = np.full(len(classes), classes[i])
        within, _ = model.parts(vectors, classes, before, before)
        _, of_class = model.parts(np.repeat(vectors[i : i + 1], len(classes), axis=0), before, before, classes)
        assert (np.exp((within + of_class).astype(float)) * 10**shares).sum() == pytest.approx(1, abs=1e-4)


def test_words_not_sent_score_the_same(spark):
    """Each invented sentence ends in one of 700 words, so that over 200 words with own vectors aren't sent."""
    frame = spark.createDataFrame([(i, f"{t} y{i % 700}", "", 0) for i, t in enumerate(list(sentences(3_000)) * 6)], SCHEMA)
    few, all_words = ({r.doc_id: r for r in score(frame, F.col("doc_id") % 10 != 0, sent_words=n).collect()} for n in (1, 100_000))
    assert all(few[i].score == pytest.approx(all_words[i].score, abs=1e-3) and few[i].n_known == all_words[i].n_known for i in few)


def test_every_repeated_word_learns_its_own_neighbours(spark):
    """1,200 invented words with one ending, in three groups that follow each other in turn."""
    rng = random.Random(5)
    groups = [[f"{'abc'[g]}{i}zz" for i in range(400)] for g in range(3)]
    texts = [" ".join(rng.choice(groups[i % 3]) for i in range(60)) for _ in range(1_000)]
    counts = Counter(" ".join(texts).split())
    rare = [sorted(group, key=lambda w: (counts[w], w))[:60] for group in groups]
    assert all(counts[w] >= 20 for group in rare for w in group)
    in_turn = " ".join(rare[i % 3][i // 3] for i in range(180))
    reversed_turn = " ".join(rare[-i % 3][i // 3] for i in range(180))
    rows = [(i, t, "", 0) for i, t in enumerate([in_turn, reversed_turn, *texts])]
    found = {r.doc_id: r for r in score(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") > 1).where("doc_id < 2").collect()}
    assert found[0].base_score == pytest.approx(found[1].base_score)
    assert found[0].score > found[1].score + 50 and found[0].score > found[0].base_score + 20


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "a b", None, None), (2, None, None, None)], SCHEMA)
    rows = score(frame, F.lit(None).cast("boolean")).collect()
    assert {(r.n_known, r.train_tokens, round(r.base_score, 9), r.score) for r in rows} == {(0, 0, 0.0, 0.0)}
    assert score(frame.limit(0), F.lit(True)).collect() == []
