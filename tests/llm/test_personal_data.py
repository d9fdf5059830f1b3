"""Personal data against plain regular expressions. All addresses, numbers and texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile

from logscope.llm.personal_data import KINDS, find_personal_data, personal_data_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    total = sum(int(d) if n % 2 == 0 else sum(divmod(2 * int(d), 10)) for n, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _strict(text):
    found = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            holds = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and _luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if holds:
                found.append((match.start(), place, match.end()))
    return sorted(found)


def _texts():
    rng = random.Random(9)
    pieces = ["a.b@c-d.example.com", "x@y.z_q@r.s", "@", "+1 (437) 555-0689", "+12 34", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "10.0.0.1", "256.1.1.1.1", "1.2.3.4.5.6.7.8", "010.1.2.3", "+", "(", "é", "字", "𝄞", "\n", "12", "3", "-", ".", " ", "  ", "a",
              "378282246310005", "+44.20.7946.0958", "555-010-1234", "mail [at] example.org", "00000000000000"]
    texts = ["".join(rng.choice(pieces) + rng.choice(("", " ", "")) for _ in range(rng.randrange(1, 25))) for _ in range(400)]
    return texts + [None, "", "1" * 50_000, "a." * 20_000, "a" * 50_000 + "@b.c", "+1 555 010 2000\n" * 1500, "@" + "1." * 5000]


def test_strict_spans_equal_plain_patterns(spark):
    texts = _texts()
    frame = spark.createDataFrame([(n, text, "s", 1) for n, text in enumerate(texts)], "doc_id long, text string, spans string, kind int")
    rows = find_personal_data(frame).collect()
    assert len(rows) == len(texts)
    added = 0
    for row in rows:
        strict = [(span["start"], span["kind"], span["stop"]) for span in row["spans"] if span["strict"]]
        assert strict == _strict(texts[row["doc_id"]]), texts[row["doc_id"]]
        for span in row["spans"]:
            if not span["strict"]:
                added += 1
                assert not any(start < span["stop"] and span["start"] < stop for start, kind, stop in strict if kind or KINDS[span["kind"]] == "email")
    assert find_personal_data(frame.limit(0)).count() == 0


def test_likely_numbers_are_added_and_doubtful_ones_are_not(spark):
    rng = random.Random(2)

    def digits(count):
        return "".join(str(rng.randrange(10)) for _ in range(count))

    texts = [f"please call +1 ({rng.randrange(200, 999)}) {digits(3)}-{digits(4)} today" for _ in range(80)]
    texts += [f"please call ({rng.randrange(200, 999)}) {digits(3)}-{digits(4)} today" for _ in range(20)]
    texts += [f"order number 0{digits(2)}-{digits(3)}-{digits(4)} was sent" for _ in range(80)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["spans"] for row in find_personal_data(frame).collect()}
    assert all(found[n][0]["strict"] for n in range(80))
    assert sum(len(found[n]) for n in range(80, 100)) >= 18
    assert sum(len(found[n]) for n in range(100, 180)) == 0


def test_digests_are_over_the_strict_spans(spark):
    folder = tempfile.mkdtemp(prefix="personal-")
    texts = _texts()[:60] + [None, None]
    spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    for row in personal_data_spans(spark, folder).collect():
        strict = _strict(texts[row["doc_id"]])
        written = [f"{KINDS[kind]}:{start}:{stop}" for start, kind, stop in strict]
        assert row["base_sha256"] == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(k == n for _, k, _ in strict) for n in range(4)]
        assert set(written) <= set(row["spans"].split(",")) | {""}
