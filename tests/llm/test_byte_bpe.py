import os
import random

import numpy as np
import pytest

from tickwise.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id BIGINT, text STRING, ids INT, name STRING, decoded STRING"


def odd_texts():
    rng = random.Random(3)
    parts = ["it's", "we'll", " the", "été", "  \n\n", " ", "\t", "12 345", "...", "<|endoftext|>", "日本語", "🙂", "　", "a", "'", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 300))) for _ in range(40)]
    # Runs longer than an overlap leave no boundary to agree on.
    return [*texts, *texts[:2], "", None, " " * 300 + "end", "x" * 400, "word " * 60 + "y" * 120 + " tail" * 30, "a\n\n" * 100]


@pytest.mark.parametrize("chunk,overlap", [(50, 16), (byte_bpe.CHUNK_CHARS, byte_bpe.OVERLAP_CHARS)])
def test_ids_equal_the_library_and_decode_exactly(spark, chunk, overlap):
    texts = odd_texts()
    rows = [(i, t, i, "clash", "clash") for i, t in enumerate(texts)] + [(0, texts[0], 0, None, None)]
    encoded = byte_bpe.encode(spark.createDataFrame(rows, SCHEMA), RANKS, chunk_chars=chunk, overlap_chars=overlap)
    assert encoded.columns == ["doc_id", "ids"]
    found = byte_bpe.decode(encoded, RANKS).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    library = byte_bpe.load_encoding(RANKS)
    for row in found:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded == text.encode()


def test_millions_of_spaces(spark):
    texts = [" " * 2_000_000 + "word", "a" + "\n" * 1_500_000, "one" + " \n" * 60_000 + "\t two" + "\u3000" * 200_000 + "\x1c."]
    encoded = byte_bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING"), RANKS)
    found = {r.doc_id: r for r in byte_bpe.decode(encoded, RANKS).collect()}
    assert all(found[i].decoded == t.encode() for i, t in enumerate(texts))
    library = byte_bpe.load_encoding(RANKS)
    space, word = library.encode_ordinary(" "), library.encode_ordinary(" word")
    assert np.frombuffer(found[0].ids, "<u4").tolist() == space * 1_999_999 + word
    assert np.frombuffer(found[2].ids, "<u4").tolist() == library.encode_ordinary(texts[2])


def test_empty_table_and_null_ids(spark):
    assert byte_bpe.encode(spark.createDataFrame([], SCHEMA), RANKS).collect() == []
    assert byte_bpe.decode(spark.createDataFrame([(None,)], "ids BINARY"), RANKS).first().decoded is None
