import random

from pyspark.sql import functions as F

from tickwise.llm.language_id import FEATURES, features, fit, predicted

# Invented prose from each language's frequent syllables.
SYLLABLES = {
    "en": "the ing th er and wh sh ly of ou",
    "de": "sch ein ung der ich keit ü ß ver auf",
    "fr": "eau ou le é tion que è ment oi ç",
    "es": "ción os de ll ñ ar que í ado rr",
}


def prose(rng, language, words):
    parts = SYLLABLES[language].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(words))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(7)
    rows = [(lang, prose(rng, lang, 30), i) for i in range(60) for lang in SYLLABLES]
    rows += [(None, "no label", 0), ("en", None, 0), ("en", "", 0)] + [rows[0]] * 50
    schema = "lang STRING, text STRING, score INT"
    model = fit(spark.createDataFrame(rows, schema), sample_rows=160)
    tests = [(lang, prose(rng, lang, 30)) for _ in range(25) for lang in SYLLABLES]
    right = sum(answer[0] == lang for (lang, _), answer in zip(tests, model.predict([t for _, t in tests]), strict=True))
    assert right >= 97
    odd = spark.createDataFrame([(None,), ("",), ("123 .. ́",), ("a",), (prose(rng, "fr", 60_000),)], "text STRING")
    found = [tuple(r.answer) for r in odd.select(predicted(F.col("text"), model).alias("answer")).collect()]
    assert found[:3] == [("und", 0.0)] * 3 and found[3][0] in SYLLABLES and found[4][0] == "fr"
    assert all(0 <= score <= 1 for _, score in found)


def test_nothing_and_one_language_to_learn(spark):
    schema = "lang STRING, text STRING"
    assert fit(spark.createDataFrame([(None, "x")], schema)).predict(["word", None]) == [("und", 0.0)] * 2
    assert fit(spark.createDataFrame([("tlh", "x")], schema)).predict(["word", ""]) == [("tlh", 1.0), ("und", 0.0)]


def test_features_are_unit_rows():
    rows = features(["word", "", "é" * 1000])
    assert rows.shape == (3, FEATURES) and abs((rows**2).sum(axis=1) - 1).max() < 1e-4
