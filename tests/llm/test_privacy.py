"""Personal data against plain regular expressions.  All names and numbers here are made up for the test."""

from __future__ import annotations

import random
import re
import time

from saleshouse.llm.privacy import find_personal_data

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, rule in RULES.items():
        for m in re.finditer(rule, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                found.append((kind, m.start(), m.end()))
    return found


PIECES = [
    "a@b.c", "x.y+z@mail-1.example.org", "@", "a@b", ".", "_q@r.st", "1.2.3.4", "256.1.1.1", "000255.0.0.01", ".5", "9",
    "4111 1111 1111 1111", "4111-1111-1111-1112", "5500000000000004", "+1 (716) 555-8176", "+49", "+44 20 7946 0958.",
    " ", "\n", "é", "🙂", "word", "-", "(", "0000 0000 0000 0000",
]


def test_base_spans_equal_plain_search(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(1, 12))) for _ in range(1500)]
    texts += ["", "7" * 50_000, "a" * 50_000 + "@", "1.2.3.4 " * 500, "+1" + " 2" * 5000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string")
    for row in find_personal_data(docs).collect():
        spans = [(s["kind"], s["start"], s["end"]) for s in row["spans"]]
        assert [s for s in spans if s[0] in RULES] == plain_spans(texts[row["doc_id"]]), texts[row["doc_id"]][:200]
        assert all(re.search(r"[^\W\d_]", texts[row["doc_id"]][a:b]) for kind, a, b in spans if kind not in RULES)
        assert (row["clean_text"] == row["text"]) == (not spans)


def test_terms_that_reveal_an_entity(spark):
    rng = random.Random(5)
    filler = lambda n: " ".join(rng.choice("time people way day thing world life hand part place".split()) for _ in range(n))
    rows = [f"{filler(9)} Zorbanius call +1 716 555 8176 {filler(9)}" for _ in range(5)]
    rows += [f"{filler(20)} call me" for _ in range(200)]
    rows += ["Unrepeated Quillon writes from q@example.org today"] * 40  # copies are one piece of evidence
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)] + [(None, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in find_personal_data(docs).collect()}
    assert found[0]["clean_text"] == rows[0].replace("Zorbanius", "[TERM]").replace("+1 716 555 8176", "[PHONE]")
    assert found[100]["clean_text"] == rows[100]
    assert found[210]["clean_text"] == rows[210].replace("q@example.org", "[EMAIL]")
    assert found[None]["spans"] == [] and found[None]["clean_text"] is None
    assert find_personal_data(docs.limit(0)).count() == 0


def test_copies_hide_no_term(spark):
    rng = random.Random(7)
    filler = lambda n: " ".join(rng.choice("time people way day thing world life hand part place".split()) for _ in range(n))
    rows = [f"{filler(20)} Zorbanius call +1 716 555 8176 {filler(20)}" for _ in range(3)]
    rows += [rows[0]] * 100 + [f"{filler(20)} call me" for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    clean = {r["doc_id"]: r["clean_text"] for r in find_personal_data(docs).collect()}
    for i in (0, 1, 2, 50):
        assert clean[i] == rows[i].replace("Zorbanius", "[TERM]").replace("+1 716 555 8176", "[PHONE]")


def test_terms_count_anywhere_in_different_texts(spark):
    rng = random.Random(8)
    filler = lambda n: " ".join(rng.choice("time people way day thing world life hand part place".split()) for _ in range(n))
    footer = "kind regards and best wishes to all of the family " * 2
    rows = [f"{filler(20)} {footer} Zorbanius +1 716 555 8176 {footer}" for _ in range(5)]  # the same passage each time
    rows += [f"Quillon {filler(60)} writes from q@example.org" for _ in range(5)]  # far apart
    rows += [f"{filler(20)} {footer} writes from here" for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    clean = {r["doc_id"]: r["clean_text"] for r in find_personal_data(docs).collect()}
    for i in range(5):
        assert clean[i] == rows[i].replace("Zorbanius", "[TERM]").replace("+1 716 555 8176", "[PHONE]")
        assert clean[5 + i] == rows[5 + i].replace("Quillon", "[TERM]").replace("q@example.org", "[EMAIL]")


def test_many_matches_in_one_text(spark):
    text = "".join(f"10.0.{i // 250}.{i % 250} é " for i in range(60_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    started = time.monotonic()
    found = find_personal_data(docs).first()
    assert [(s["kind"], s["start"], s["end"]) for s in found["spans"]] == plain_spans(text)
    assert found["clean_text"] == re.sub(r"10\.0\.([0-9]+)\.[0-9]+", lambda m: "[IP]" if int(m[1]) < 256 else m[0], text)
    assert time.monotonic() - started < 60  # a list that is copied for each match takes many minutes


def test_own_columns_stay(spark):
    names = ["digest", "digest_", "known", "terms", "base", "own", "at", "text_", "spans"]
    docs = spark.createDataFrame([(*names, "to a@b.cd")], [*names, "text"])
    row = find_personal_data(docs).first().asDict()
    assert all(row[n] == n for n in names[:-1]) and row["clean_text"] == "to [EMAIL]" and len(row["spans"]) == 1
