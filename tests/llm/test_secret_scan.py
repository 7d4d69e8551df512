import re

from pyspark.sql import functions as F

from taxroll.llm.common import read_raw
from taxroll.llm.secret_scan import RULES, document_secrets, find_secrets, redact_secrets, trigram_query

# Made up for the tests, like all credentials below.
KEY = "AKIA" + "Q7" * 8


def spans_by_plain_search(text):
    found = [(m.start(), place, rule.kind, m.end()) for place, rule in enumerate(RULES)
             for m in re.compile(rule.pattern, re.ASCII).finditer(text or "") if len(m[rule.group]) >= rule.least]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_trigram_queries():
    assert trigram_query("(?i)(Token|api_?key)[:=]") == sorted(
        [frozenset({"tok", "oke", "ken"}), frozenset({"api", "pik", "ike", "key"}),
         frozenset({"api", "pi_", "i_k", "_ke", "key"})], key=sorted)
    assert trigram_query("[0-9a-f]+") == [] and trigram_query("(secret|..)x") == []


def test_documents_match_a_plain_search(spark, root):
    texts = {r.doc_id: r.text for r in read_raw(spark, root, "documents").collect()}
    found = {r.doc_id: r.spans for r in document_secrets(spark, root).collect()}
    assert found == {i: spans_by_plain_search(t) for i, t in texts.items()}


def test_odd_texts(spark):
    texts = [None, "", "secret=token: abcdefgh", "TOKEN = 'abc', Passwd:\"hunter2-hunter2\" api_key=12345",
             f"é {KEY} {KEY}x AKIA7", "a" * 23 + " " + "0f" * 12, "ſecret=abcdefgh toKen=abcdefgh",
             "password=" + "0a" * 20 + " password=secret", "-----BEGIN RSA PRIVATE KEY-----",
             "😀 secret: 123456", "token=abcdef " * 400 + "end", "x" * 400_000 + " token=abcdef",
             "xoxb-1234567890-abcdefgh eyJhbGci.eyJzdWIi.c2ln"]
    rows = [(i % 9 or None, t, "x") for i, t in enumerate(texts)] + [(1, "token=abcdef", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, kinds string")
    found = find_secrets(docs).select("text", F.array_join(F.transform(
        "secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",").alias("spans")).collect()
    assert sorted((r.text or "", r.spans) for r in found) == \
        sorted((t or "", spans_by_plain_search(t)) for _, t, _ in rows)
    assert find_secrets(docs.limit(0)).collect() == []


def test_redaction(spark):
    docs = spark.createDataFrame([(1, "é token=" + "0a" * 20 + f", {KEY}.", 9, "x"), (2, "clean", 5, "x"),
                                  (None, None, None, "x")], "doc_id long, text string, n_chars long, secret_spans string")
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns
    assert {(r.text, r.n_chars) for r in clean.collect()} == {
        ("é [REDACTED], [REDACTED].", 25), ("clean", 5), (None, None)}


def test_texts_with_thousands_of_secrets(spark):
    # Made-up hashes, some inside a password, so that spans of two rules overlap throughout the text.
    parts = [("password=x" if i % 3 == 0 else "é ") + f"{i:032x}" + ", " for i in range(3000)]
    docs = spark.createDataFrame([(1, "".join(parts) + "end")], "doc_id long, text string")
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    assert find_secrets(docs).select(spans).first()[0] == spans_by_plain_search("".join(parts) + "end")
    assert redact_secrets(docs).first().text == "".join(
        "[REDACTED], " if i % 3 == 0 else "é [REDACTED], " for i in range(3000)) + "end"


def test_redaction_leaves_nothing_of_a_private_key(spark):
    # Made up for the test: no real key has these characters.
    lines = ["MIIEvQ" + "Zk7+" * 14 + "/9", *["Zk7/" * 16] * 500, "Zk7Zk7=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C3D\n\n"
    body = "\n".join(lines)
    texts = {
        f"Before\n{begin}\n{body}\n{end}\nafter": "Before\n[REDACTED]\nafter",
        f"{begin}\r\n{headers}{body}\r\n{end} {begin}\n{body}\n{end}": "[REDACTED] [REDACTED]",
        f"{begin}\n{body}\n\nSome text - after it.": "[REDACTED]\n\nSome text - after it.",
        f"{begin}\n{headers}{body[:-5]}": "[REDACTED]",
        f"{begin}\n{body}\n-----BEGIN CERTIFICATE-----": "[REDACTED]\n-----BEGIN CERTIFICATE-----",
        f'{{"key": "{begin}\\n' + "\\n".join(lines) + '\\n"}': '{"key": "[REDACTED]\\n"}',
        f"{begin} {' '.join(lines)} and text": "[REDACTED] and text",
        f"A key starts with {begin} as its first line.": "A key starts with [REDACTED] as its first line.",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in redact_secrets(docs).orderBy("doc_id").collect()] == list(texts.values())
    assert [r.spans for r in find_secrets(docs).orderBy("doc_id").select(F.array_join(F.transform(
        F.filter("secrets", lambda s: s["kind"] == "private_key"),
        lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",").alias("spans")).collect()] == [
        ",".join(s for s in spans_by_plain_search(t).split(",") if s.startswith("private_key")) for t in texts]
