"""The language of a text, decided in two steps.

First the language family, then, only among that family's languages, the
language itself.  Both steps let linear support vector machines vote, one for
each pair of classes, over the text's letter sequences: close relatives are
told apart by machines that have seen nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ISO 639-1 codes by family; a language that isn't listed belongs to the family "other".
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indic": "bn gu hi mr ne pa ur",
    "semitic": "ar he mt",
    "east asian": "ja ko zh",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNKNOWN = "und"
FEATURES = 4096
#: Labelled rows that the machines are fitted on, shared evenly by the languages.
SAMPLE_ROWS = 3_000
ROWS_AT_ONCE = 256


def features(texts: list[str]) -> np.ndarray:
    """Each text's byte pairs and triples, counted in hashed bins; one row of length 1 (or 0 if too short) for each."""
    rows = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(rows, texts, strict=True):
        data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
        pairs = data[:-1] * 251 + data[1:]
        triples = pairs[:-1] * 241 + data[2:] * 7919
        for grams in (pairs, triples):
            row += np.bincount((grams ^ (grams >> 11)) % FEATURES, minlength=FEATURES)
    np.sqrt(rows, out=rows)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_machine(rows: np.ndarray, signs: np.ndarray, cost: float = 10.0, steps: int = 200) -> np.ndarray:
    """Weights, the bias last, of a linear support vector machine with squared hinge loss (accelerated gradient steps)."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    signs = signs.astype(np.float32)
    # Each side weighs the same, however many rows it has.
    share = (cost / np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum())).astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    rate = np.float32(1 / (1 + 2 * cost * 2 * 2))
    for step in range(steps):
        gap = np.maximum(0, 1 - signs * (rows @ ahead))
        moved = ahead - rate * (ahead - 2 * ((share * signs * gap) @ rows))
        ahead = moved + np.float32(step / (step + 3)) * (moved - weights)
        weights = moved
    return weights


@dataclass(frozen=True)
class Vote:
    """Classes and, for each pair of them, the machine that tells the first from the second."""

    classes: list[str]
    machines: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> Vote:
        classes = sorted(set(labels.tolist()))
        machines = [np.zeros((0, FEATURES + 1), np.float32)]
        for first, second in combinations(classes, 2):
            either = (labels == first) | (labels == second)
            machines.append(fit_machine(rows[either], np.where(labels[either] == first, 1.0, -1.0))[None])
        return cls(classes, np.concatenate(machines))

    def decide(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with the most support and its share, from 0 to 1; ties go to the first in order."""
        if len(self.classes) == 1:
            return np.zeros(len(rows), int), np.ones(len(rows))
        support = np.zeros((len(rows), len(self.classes)))
        margins = rows @ self.machines[:, :-1].T + self.machines[:, -1]
        for (first, second), margin in zip(combinations(range(len(self.classes)), 2), margins.T, strict=True):
            sure = 1 / (1 + np.exp(-3 * margin.astype(float)))
            support[:, first] += sure
            support[:, second] += 1 - sure
        best = support.argmax(axis=1)
        return best, support[np.arange(len(rows)), best] / (len(self.classes) - 1)


@dataclass(frozen=True)
class LanguageModel:
    """`families` is None if nothing was learnt; `languages` has one vote for each family."""

    families: Vote | None
    languages: list[Vote]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, score) of each text; `und` and 0 for null, for texts without a letter and if nothing was learnt."""
        answers = [(UNKNOWN, 0.0)] * len(texts)
        known = [i for i, text in enumerate(texts) if text and self.families and any(map(str.isalpha, text))]
        for start in range(0, len(known), ROWS_AT_ONCE):
            part = np.array(known[start : start + ROWS_AT_ONCE])
            rows = features([texts[i] for i in part])
            families, sure = self.families.decide(rows)
            for family in np.unique(families):
                its = families == family
                best, share = self.languages[family].decide(rows[its])
                for i, language, score in zip(part[its], best, share * sure[its], strict=True):
                    answers[i] = (self.languages[family].classes[language], float(min(1.0, score)))
        return answers


def fit(labelled: DataFrame, text_column: str = "text", label_column: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from about `sample_rows` of the rows with a text and a language, in equal shares by language.

    Rows are drawn by a hash of their text, and copies count once, so the same
    rows always give the same model.
    """
    rows = labelled.select(F.col(label_column).alias("lang"), F.col(text_column).alias("text")).where(
        "lang IS NOT NULL AND text IS NOT NULL"
    )
    rows = rows.withColumn("draw", F.xxhash64("text"))
    counts = dict(rows.groupBy("lang").agg(F.approx_count_distinct("draw")).collect())
    if not counts:
        return LanguageModel(None, [])
    scale = 1 << 30
    shares = {lang: min(1.0, sample_rows / len(counts) / max(1, count)) for lang, count in counts.items()}
    limit = F.create_map(*(F.lit(x) for lang, share in shares.items() for x in (lang, int(share * scale))))
    drawn = rows.where(F.pmod("draw", F.lit(scale)) <= F.element_at(limit, F.col("lang"))).dropDuplicates(["lang", "draw"])

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([features([t.as_py()])[0].astype(np.float16).tobytes() for t in texts], pa.binary())

    sample = drawn.select("lang", "draw", packed("text").alias("row")).orderBy("lang", "draw").collect()
    known = np.frombuffer(b"".join(bytes(r.row) for r in sample), np.float16).reshape(-1, FEATURES).astype(np.float32)
    languages = np.array([r.lang for r in sample], dtype=object)
    families = np.array([FAMILY_OF.get(lang, "other") for lang in languages], dtype=object)
    vote = Vote.fit(known, families)
    return LanguageModel(vote, [Vote.fit(known[families == f], languages[families == f]) for f in vote.classes])


def predicted(text: Column, model: LanguageModel) -> Column:
    """The model's answer on a string column, as STRUCT<lang STRING, score DOUBLE>; see `LanguageModel.predict`."""
    answer = pa.struct({"lang": pa.string(), "score": pa.float64()})

    @F.arrow_udf("struct<lang:string,score:double>")
    def languages(texts: pa.Array) -> pa.Array:
        return pa.array([{"lang": lang, "score": score} for lang, score in model.predict(texts.to_pylist())], answer)

    return languages(text)
