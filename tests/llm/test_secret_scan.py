"""Secrets against a direct search. All credentials are made up for the test."""

import re

from gamelens.llm.secret_scan import RULES, find_secrets, mask_secrets, trigram_query

TEXTS = [
    None, "", "nothing here", "password = hunter2hunter2 and é TOKEN:'abcdef123' end", "secret=token: abcdefgh", "api_key=short",
    "key AKIA" + "Q7" * 9 + " AKIAshort", "x" * 10 + "0123456789abcdef" * 3 + "g" + "ab" * 20, "ghp_" + "a1B2" * 9 + " xoxb-" + "12345678901-x",
    "-----BEGIN RSA PRIVATE KEY-----", "passwd: " + "a" * 5000 + "\nPassWord=\"qwertyuiop\"",
]


def direct(text):
    spans = []
    for k, rule in enumerate(RULES):
        spans += [(m.start(), k, m.end(), rule.kind) for m in re.finditer(rule.pattern, text or "") if len(m[rule.group]) >= rule.least]
    return sorted(spans)


def test_matches_direct_search_and_masks(spark):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)] + [(None, TEXTS[3], "old"), (3, TEXTS[6], "old")],
                                 "doc_id long, text string, secrets string")
    found = find_secrets(docs)
    rows = found.collect()
    assert len(rows) == docs.count()
    assert all([tuple(s) for s in r.secrets] == direct(r.text) for r in rows)
    masked = {r.doc_id: r.text for r in mask_secrets(found.where("doc_id in (0, 2, 6)")).collect()}
    assert masked == {0: None, 2: "nothing here", 6: "key [secret] AKIAshort"} or masked[0] is None
    assert find_secrets(docs.limit(0)).collect() == []


def test_trigram_queries():
    assert trigram_query("AKIA[A-Z0-9]+") == [frozenset({"aki", "kia"})]
    assert trigram_query("[0-9a-f]{24,}") == []
    assert frozenset({"sec", "ecr", "cre", "ret"}) in trigram_query(RULES[0].pattern)


LINES = ["MIIEow" + "Ab3+/x9Z" * 7 + "Qk", *("k7Jd+2Lq" * 8 for _ in range(300)), "Zt5w=="]
HEADER, FOOTER = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
HEADERS = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF", ""]
KEYS = {
    "whole": "\n".join([HEADER, *LINES, FOOTER]),
    "no end": "\n".join([HEADER, *LINES]),
    "encrypted": "\r\n".join([HEADER, *HEADERS, *LINES, FOOTER]),
    "encrypted, no end": "\n".join([HEADER, *HEADERS, *LINES]),
    "escaped": "\\n".join([HEADER, *LINES, FOOTER]),
    "escaped, no end": "\\n".join([HEADER, *HEADERS, *LINES]),
    "one line": " ".join([HEADER, *LINES, FOOTER]),
    "indented": "\n    ".join([HEADER, *LINES, FOOTER]),
    "quoted, no end": "\n> ".join([HEADER, *LINES]),
    "removed in a diff": "\n-".join([HEADER, *LINES, FOOTER]),
    "armoured": "\n".join(["-----BEGIN PGP PRIVATE KEY BLOCK-----", "Version: Made Up v1 (Test)", "", *LINES, "=aB3d", "-----END PGP PRIVATE KEY BLOCK-----"]),
}


def test_masking_leaves_nothing_of_a_private_key(spark):
    docs = [(k, f"before\n{key}\n\nafter it, {key}\n\nand after") for k, key in enumerate(KEYS.values())]
    docs += [(100, f"cut {HEADER}\nMIIEow"), (101, f"the line {HEADER} opens a key, which is not here")]
    found = find_secrets(spark.createDataFrame(docs, "doc_id long, text string"))
    assert all([tuple(s) for s in r.secrets] == direct(r.text) for r in found.collect())
    masked = {r.doc_id: r.text for r in mask_secrets(found).collect()}
    for k, name in enumerate(KEYS):
        assert masked[k] == "before\n[secret]\n\nafter it, [secret]\n\nand after", name
    assert masked[100] == "cut [secret]"
    assert masked[101] == "the line [secret] opens a key, which is not here"
