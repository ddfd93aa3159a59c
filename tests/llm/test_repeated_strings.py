"""Removal of repeated byte strings from small made-up texts, against a dictionary of all strings."""

from __future__ import annotations

import random

import pytest

from comunalytics.llm import repeated_strings as rs

SCHEMA = "doc_id long, text string, doc string, version int"


def _texts():
    rng = random.Random(8)

    def prose(n):
        return "".join(rng.choice("abcdeé \n") for _ in range(n))

    texts = {k: prose(rng.randint(0, 600)) for k in range(60)}
    for k in range(60, 120):  # passages of every length around the limit, from one or two earlier texts, at any offset
        a, b = texts[rng.randrange(60)], texts[rng.randrange(60)]
        at, size = rng.randrange(len(a) + 1), rng.randint(40, 70)
        texts[k] = prose(rng.randint(0, 80)) + a[at:at + size] + rng.choice(["", prose(3)]) + b[-size:] + prose(rng.randint(0, 60))
    return texts | {130: texts[3], 131: texts[3], 132: texts[4] + "x", 133: "a" * 500, 134: "b" * 90 + "a" * 51, 135: "a" * 49, 136: "a" * 50,
                    137: "ab" * 300, 138: "b" + "ab" * 40, 139: None, 140: "", 141: prose(49), -5: texts[5][10:200]}


def _plain(texts):
    first = {}
    for k, t in texts:
        data = (t or "").encode()
        for i in range(len(data) - 49):
            first[data[i:i + 50]] = min(first.get(data[i:i + 50], k), k)
    out = []
    for k, t in texts:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < k:
                gone[i:i + 50] = b"\1" * 50
        spans = [i for i in range(len(data) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(data) else 0)]
        out.append((k, len(data), list(zip(spans[::2], spans[1::2])), bytes(x for x, g in zip(data, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("piece", [rs.PIECE, 256])
def test_exactly_the_repeated_strings_go(spark, monkeypatch, piece):
    monkeypatch.setattr(rs, "PIECE", piece)
    rows = [*_texts().items(), (3, "other text with a known id " + _texts()[6]), (3, _texts()[3])]
    random.Random(2).shuffle(rows)
    given = spark.createDataFrame([(*r, "extra", 1) for r in rows], SCHEMA).repartition(5)
    got = sorted((r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in rs.remove_repeated_strings(given).collect())
    assert got == _plain(rows)
    assert sum(bool(s) for _, _, s, _ in got) > 40


def test_rows_without_an_id_come_last(spark):
    text = _texts()[1] * 2
    given = spark.createDataFrame([(None, text, "", 0), (9, text, "", 0), (None, None, "", 0)], SCHEMA)
    got = {(r.doc_id, r.n_bytes): len(r.kept) for r in rs.remove_repeated_strings(given).collect()}
    size = len(text.encode())
    assert got == {(None, size): 0, (9, size): size, (None, 0): 0}
    assert rs.remove_repeated_strings(given.limit(0)).count() == 0
