import random
import re

import corpus_pipeline
from tests.llm.test_language_id import prose
from tickwise.llm import decontaminate

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
# Made up for the test.
SECRET = "password=hunter2hunter2"


def table(spark, rows, folder):
    spark.createDataFrame([(i, t, lang, f"s{i % 7}", len(t or "")) for i, t, lang in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(11)
    clean = [(i, prose(rng, "en" if i % 2 else "de", 80), "en" if i % 2 else "de") for i in range(40)]
    passage = prose(rng, "en", 20)
    rows = [
        *clean,
        (100, None, None),
        (101, "12345 ...", "en"),
        (102, clean[3][1], "en"),
        (103, clean[5][1].upper(), None),
        (104, f"{prose(rng, 'en', 60)} {passage} {prose(rng, 'en', 60)}", "en"),
        (105, f"{prose(rng, 'de', 60)} {SECRET} end", "de"),
    ]
    folder = str(tmp_path)
    table(spark, rows, folder)
    spark.createDataFrame([(1, passage)], "item_id BIGINT, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema.names == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    everything = {i for i, *_ in rows}
    assert kept["language"].keys() == everything - {100, 101}
    assert kept["near duplicates"].keys() == everything - {100, 101, 102, 103}
    assert kept["benchmark"].keys() == everything - {100, 101, 102, 103, 104}
    masked = kept["secrets"]
    assert masked.keys() == kept["benchmark"].keys() and masked[105].text.endswith("password=[SECRET] end")
    assert all(masked[i].text == text and masked[i].n_chars == len(text) for i, text, _ in clean)
    tokens = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert tokens.keys() == masked.keys() and all(r.n_tokens == len(r.ids) // 4 > 0 for r in tokens.values())


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rng = random.Random(3)
    a, b, c, d = (prose(rng, "en", 80) for _ in range(4))
    rows = [(1, a), (1, a), (2, b), (2, c), (3, b), (None, d), (None, d), (None, a), (5, c)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, 1), (b, 2), (c, 2), (d, None)])


def test_rows_that_share_an_id_are_judged_alone(spark):
    rng = random.Random(4)
    passage, clean = prose(rng, "en", 15), [prose(rng, "en", 40) for _ in range(4)]
    bad = f"{clean[0]} {passage} {clean[1]}"
    rows = [(None, clean[0]), (None, bad), (None, clean[1]), (2, clean[2]), (2, bad), (2, bad), (3, None), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA)
    left = decontaminate.remove_contaminated(docs, spark.createDataFrame([(1, passage)], "item_id BIGINT, text STRING"))
    assert left.columns == docs.columns
    assert sorted(map(repr, ((r.doc_id, r.text) for r in left.collect()))) == sorted(repr(r) for r in rows if r[1] != bad)

    rows = [(i, f"{t} {SECRET}{n}") for n, t in enumerate(clean) for i in (None, 5, 5)] + [(None, None), (5, clean[0])]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA)
    masked = corpus_pipeline.mask_secrets(spark, docs, "")
    expected = [(i, t and re.sub("hunter.*", "[SECRET]", t)) for i, t in rows]
    assert sorted(map(repr, ((r.doc_id, r.text) for r in masked.collect()))) == sorted(map(repr, expected))


def test_unlabelled_documents_stay(spark):
    texts = ["some words", "\u00e9", "\u4e2d\n12", "12345 ...", "", None]
    docs = spark.createDataFrame([(i, t, None, "s", 0) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 1, 2}


def test_empty_table(spark, tmp_path):
    table(spark, [], str(tmp_path))
    spark.createDataFrame([], "item_id BIGINT, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
