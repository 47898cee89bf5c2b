"""Secret scans against a plain scan. All credentials here are made up for the test."""

from __future__ import annotations

import random
import re

from shelfwise.llm import exact_dedup, secrets

KINDS = secrets.STRONG | secrets.WEAK


def plain_spans(text: str, scope: int = secrets.SCOPE) -> list[tuple[int, int, str]]:
    found = []
    for kind, (pattern, group, least) in KINDS.items():
        pattern = pattern.replace("(?i)", "")
        for m in re.finditer(pattern, text, re.I if kind in ("assign", "identifier") else 0):
            value = m[group]
            mixed = kind != "secret" or (re.search("[0-9]", value) and re.search("[A-Za-z]", value))
            if len(value) >= least and mixed:
                found.append((m.start(), m.end(), kind))

    def gap(a, b):
        return max(b[0] - a[1], a[0] - b[1])

    strong = [s for s in found if s[2] in secrets.STRONG]
    sites = [s for s in found if s[2] == "endpoint"]
    weak = [s for s in found if s[2] in ("identifier", "secret") and all(gap(s, o) >= 0 for o in strong + sites)]
    kept = set(strong)
    for name in [s for s in weak + strong if s[2] in ("identifier", "access")]:
        for secret in [s for s in weak + strong if s[2] in ("secret", "assign", "hex")]:
            near = any(sum(gap(*pair) <= scope for pair in ((site, name), (site, secret), (name, secret))) >= 2 for site in sites)
            if near and gap(name, secret) >= 0:
                kept |= {s for s in (name, secret) if s in weak}
    return sorted(kept, key=lambda s: (s[0], list(KINDS).index(s[2])))


def found_spans(spark, texts: list[str | None]) -> dict[int, list[tuple[int, int, str]]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in secrets.secret_spans(docs).collect()}


def test_long_parts_and_scattered_endpoints(spark):
    long = "Zx9" * 150
    far = " word" * 100
    texts = [
        f"user=bob99 {long} https://api.example/v1",  # the secret is longer than the scope
        f"https://api.example/{'p' * 900} user=bob99 {long}",
        f"https://a.example/x user=bob99 {far}{far} Zx9Zx9Zx9Zx9Zx9Zx9 https://b.example/x",  # an endpoint for each part only
        f"user=bob99{far[:280]} https://a.example/x {far}Zx9Zx9Zx9Zx9Zx9Zx9",  # the secret is too far away
        "account=Zx9Zx9Zx9Zx9Zx9Zx9 at https://a.example/x",  # one part cannot be both
    ]
    found = found_spans(spark, texts)
    assert [[texts[i][a:b] for a, b, _ in found[i]] for i in range(5)] == [["user=bob99", long]] * 2 + [[]] * 3


def test_random_texts_match_a_plain_scan(spark):
    dice = random.Random(11)
    parts = ["user=bob99", "login: al", "AKIA" + "Q7" * 9, "token = abc123", "secret:x", "ab12" * 7, "Zx9-" * 5, "Zx9+" * 90,
             "https://a.example/x", "http://b.example/?token=abcdef1", "https://c.example/" + "y" * 700, "😀"]
    texts = [" ".join(dice.choice(parts) if dice.random() < 0.4 else "w" * dice.randrange(1, 120) for _ in range(dice.randrange(40)))
             for _ in range(300)] + [None, ""]
    found = found_spans(spark, texts)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i] == plain_spans(text or ""), text
    assert sum(kind in secrets.WEAK for spans in found.values() for *_, kind in spans) > 100


def test_columns_of_any_name_pass_through(spark):
    names = "doc_id long, text string, spans int, text_key int, doc int, row int, rest int, is_null int, digest int, order int, salt int"
    rows = [(i, text, *range(9)) for i, text in enumerate(["token=abcdef1 x", "clean", None])]
    docs = spark.createDataFrame(rows, names)
    masked = secrets.redact_secrets(docs)
    assert masked.columns == docs.columns
    assert sorted(map(tuple, masked.collect())) == [(0, "[SECRET] x", *range(9)), *rows[1:]]
    kept = exact_dedup.drop_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows
