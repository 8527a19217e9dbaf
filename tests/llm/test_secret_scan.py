import hashlib

from tickwise.llm.secret_scan import listed, redact, scan

SCHEMA = "doc_id BIGINT, text STRING, source STRING, spans INT, owners STRING"
# All credentials below are made up for the test.
ACCESS = "AKIA" + "ABCD1234EFGH5678"
HEX = "0123456789abcdef01234567"
OPAQUE = "Zx9" * 9


def docs(spark, rows):
    return spark.createDataFrame([(i, text, source, 1, "clash") for i, text, source in rows], SCHEMA)


def spans_of(spark, rows):
    found = scan(docs(spark, rows))
    assert found.columns == ["doc_id", "spans"]
    return {r.doc_id: r.spans for r in found.select("doc_id", listed(found.spans).alias("spans")).collect()}


def test_patterns_and_offsets(spark):
    texts = {
        1: "é🙂 password=abc123",
        2: "Token : 'abcdef' api_key=\"zz\" APIKEY=zzzzzz",
        3: "token=token:abcdef secret=short",
        4: ACCESS + " AKIASHORT " + HEX + " " + HEX[:23],
        5: f'token = "{HEX}"',
        6: OPAQUE + " " + "x" * 40 + " " + "1" * 30,
        7: "pa\u017f\u017fword=abcdef to\u212aen=abcdef",
        8: "",
        9: None,
    }
    found = spans_of(spark, [(i, t, "s") for i, t in texts.items()])
    assert found == {
        1: "assign:3:18",
        2: "assign:0:15,assign:30:43",
        3: "",
        4: "access:0:20,hex:31:55",
        5: "assign:0:33,hex:9:33",
        6: "opaque:0:27,hex:69:99",
        7: "",
        8: "",
        9: "",
    }


def test_widely_copied_values_are_told_apart_and_stay(spark):
    rows = [(i, f"see password=example1 or password=mine{i:04d}!", f"s{i % 4}") for i in range(40)]
    rows += [(50, "password=onlyhere", None), (50, "password=onlyhere", None), (51, None, "s1"), (52, "clean text", "s2")]
    table = docs(spark, rows)
    spans = {r.doc_id: r.spans for r in scan(table).collect()}
    assert [(s.copied, s.owners, s.repositories) for s in spans[7]] == [(True, 4, 40), (False, 1, 1)]
    assert spans[50][0].digest == hashlib.sha256(b"onlyhere").hexdigest() and spans[50][0].repositories == 1
    out = redact(table)
    assert out.columns == table.columns and out.count() == len(rows)
    text = {r.doc_id: r.text for r in out.collect()}
    assert text[7] == "see password=example1 or password=[SECRET]!"
    assert (text[50], text[51], text[52]) == ("password=[SECRET]", None, "clean text")


def test_owners_and_repositories_decide_together(spark):
    rows = [(i, "password=fewfiles", f"s{i}") for i in range(5)]
    rows += [(100 + i, "password=oneowner", "hot") for i in range(1_000)]
    rows += [(2_000 + i, "password=ownfiles", "s1") for i in range(50)]
    spans = {r.doc_id: r.spans[0] for r in scan(docs(spark, rows)).collect()}
    assert [(spans[i].owners, spans[i].repositories, spans[i].copied) for i in (0, 100, 2_000)] == [
        (5, 5, False), (1, 1_000, True), (1, 50, False)
    ]


def test_overlapping_values_are_masked_whole(spark):
    table = docs(spark, [(1, f"a password=Ab1-{HEX}-Zx9 b token={HEX} c", "s")])
    assert redact(table).first().text == "a password=[SECRET] b token=[SECRET] c"


def test_empty_table(spark):
    assert scan(docs(spark, [])).collect() == [] and redact(docs(spark, [])).collect() == []
