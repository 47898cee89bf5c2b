"""Fill-in-the-middle examples against plain cuts of invented texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from shelfwise.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, form string, units int"


def plain_example(doc_id: int | None, text: str) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(k % (len(units) + 1) for k in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_examples_match_plain_cuts_and_restore_the_text(spark):
    dice = random.Random(2)
    letters = ["word", "Two", " ", " ", "\n", "é", "😀", "<", "S>", "<P", ">", "$1", "\\", "京", "\x00"]
    rows = [(i, "".join(dice.choices(letters, k=dice.randrange(60)))) for i in range(300)]
    rows += [(300 + i, text) for i, text in enumerate([None, "", "a", "é", "has <M> in it", "<P", "Long text, " * 30_000, "z" * 200_000])]
    rows += [(None, "no id at all"), (5, "id again"), rows[7]]
    made = fim.fill_in_middle(spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA))
    again = made.select("*", fim.restored(made["output"], made["form"]).alias("text")).collect()
    expected = Counter((i, *plain_example(i, text or ""), text or "") for i, text in rows)
    assert Counter(map(tuple, again)) == expected
    assert {row.form for row in again} == {"plain", "psm", "spm"}


def test_every_rank_is_found():
    for text in ("", "one", "a b" * 3, "Ähm, 12 words and 😀s. " * 400):
        starts = [unit.start() for unit in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)]
        units = fim.UnitList(text)
        assert [units.place(rank) for rank in range(units.size + 1)] == [*starts, len(text)]
    assert len(units.lanes) > 2


def test_no_documents(spark):
    assert not fim.fill_in_middle(spark.createDataFrame([], SCHEMA)).collect()
