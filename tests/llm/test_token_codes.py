import os
import random
import unicodedata
import zlib
from functools import lru_cache

import numpy as np
import pytest

from tickwise.llm.token_codes import Segment, WordEncoder, pack, read, summarise, write

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id BIGINT, text STRING, start INT, path STRING"


@lru_cache
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER)


def library_ids(text):
    return library().encode(text, add_special_tokens=False).ids


def odd_texts():
    rng = random.Random(9)
    parts = ["it's", "WE'LL", "été.", "Été", "Σίσυφος", "İstanbul", "ß,", "x1", "12 345", "...", "<|endoftext|>", "<|ENDOFTEXT|>.", "日本", "🙂", "　", "\x1c", "a", ".", " ", "\n", "́", "ǅ"]
    return ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 60))) for _ in range(60)]


def test_words_encode_as_the_library_does():
    encoder = WordEncoder(TOKENIZER)
    for text in [*odd_texts(), "", " \t"]:
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == library_ids(text), text


def test_letters_before_a_mark():
    encoder, rng = WordEncoder(TOKENIZER), random.Random(1)
    every = [chr(i) for i in range(0x80, 0x30000) if unicodedata.category(chr(i))[0] in "LM"]
    words = ["ALİ.", "पहा\u095c,", "ALİ,", *("".join(rng.choices(every, k=rng.randint(1, 3))) for _ in range(20_000))]
    words += [c for c in every if not unicodedata.normalize("NFC", c).lower()[-1:].isalpha()]
    for word in words:
        for mark in ".,":
            assert np.frombuffer(encoder.encode((word + mark).encode()), "<u4").tolist() == library_ids(word + mark), ascii(word)


@pytest.mark.parametrize("size,top", [(0, 1), (1, 1), (511, 300), (512, 300), (5_000, 2**32), (5_000, 70_000), (5_000, 200)])
def test_any_id_is_read_alone(size, top):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, top, size, dtype=np.uint64).astype(np.uint32)
    data = b"xx" + pack([7], np.array([size]), ids) + b"\n"
    segment = Segment(data, 2)
    assert segment.stop == len(data) - 1 and segment.ids(0, size).tolist() == ids.tolist()
    for place in rng.integers(0, size, 40).tolist() if size else []:
        assert segment[place] == ids[place]
        assert segment.ids(place, min(size, place + 700)).tolist() == ids[place : place + 700].tolist()


def test_files_give_back_every_document(spark, tmp_path):
    texts = [*odd_texts(), None, "", "long word " * 20_000]
    rows = [(i * 7 % 101, t, 0, "clash") for i, t in enumerate(texts)] + [(None, "no id", 0, None), (0, texts[0], 0, None)]
    folder = str(tmp_path / "codes")
    write(spark.createDataFrame(rows, SCHEMA), TOKENIZER, folder, end_id=1, segment_ids=500, file_segments=2)
    assert len(list((tmp_path / "codes").glob("part-*-c001.*"))) > 0
    out = summarise(read(spark, folder))
    assert out.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    expected, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*library_ids(text or ""), 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, out.collect()), key=lambda r: r[1]) == expected
    write(spark.createDataFrame([], SCHEMA), TOKENIZER, str(tmp_path / "none"), end_id=1)
    assert summarise(read(spark, str(tmp_path / "none"))).collect() == []
