"""Each text operator on small made-up documents, odd rows included, against a plain computation of the same result."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from comunalytics.llm import (language_model, main_text, mixing, ngram_join, packing, quality, repeated_passages, spot_signatures,
                              web_archive)

SCHEMA = "doc_id long, text string, lang string, source string, bits string, size long"


def prose(rng: random.Random, n: int) -> str:
    words = ["".join(rng.choice("bcdfgl") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n)]
    return " ".join(rng.choice(["the", "of", "and"]) if rng.random() < 0.25 else w + ("." if rng.random() < 0.1 else "") for w in words)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made up: unique texts, exact and near copies, a shared passage, repeated lines, and null, empty, blank and tiny texts."""
    rng = random.Random(3)
    out: dict[int, str | None] = {k: "\n".join(prose(rng, rng.randint(15, 60)) for _ in range(rng.randint(1, 5))) for k in range(1, 60)}
    out |= {100: out[5], 101: out[5], 102: out[7].upper()}
    words = out[9].split(" ")
    words[3] = "changed"
    out[103] = " ".join(words) + " " + prose(rng, 2)
    passage = prose(rng, 70)
    out |= {104: out[11] + " " + passage, 105: passage + "\n" + out[12][:40], 106: out[13] + "\n" + out[14].split("\n")[0]}
    out |= {200: None, 201: "", 202: " \n\t ", 203: "un.", 204: "a b c d e " * 400, 205: "1 2 3\n1 2 3"}
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 11 == 0 else f"s{k % 3}", "extra", 1) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_text_statistics_equal_a_plain_count(documents, texts):
    for r in quality.judge_documents(documents).collect():
        words = (texts[r.doc_id] or "").split()
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert r.kept == (not r.base_failed and r.doc_id != 102)  # 102 is all capitals


def test_one_in_100_000_normal_documents_is_an_outlier():
    x = quality.MAX_DISTANCE
    beyond = math.erfc(math.sqrt(x / 2)) + math.sqrt(2 * x / math.pi) * math.exp(-x / 2) * (1 + x / 3)  # chi-square, five degrees of freedom
    assert beyond == pytest.approx(1e-5, rel=0.01)


def test_near_duplicates_are_those_of_all_pairs(documents, texts):
    root = {k: k for k in texts}
    for a, b in combinations(sorted(texts), 2):
        if ngram_join.jaccard(texts[a], texts[b]) >= 0.8:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {k: new if v == old else v for k, v in root.items()}
    rows = ngram_join.near_duplicates(documents).collect()
    assert {r.doc_id: r.class_id for r in rows} == root
    assert sum(r.keep for r in rows) == len(set(root.values()))


def test_near_copies_count_all_their_links(spark):
    rng = random.Random(10)
    words = prose(rng, 150).split()
    rows = []
    for k in range(40):  # made up: one text with another word changed each time, under ids that repeat or are null
        changed = [*words]
        changed[3 * k + 5] = f"new{k}"
        rows.append((None if k % 9 == 0 else k // 2, " ".join(changed)))
    found = ngram_join.near_duplicates(spark.createDataFrame(rows + [(50, prose(rng, 90))], "doc_id long, text string")).collect()
    pairs = [(a, b) for a, b in combinations(range(40), 2) if ngram_join.jaccard(rows[a][1], rows[b][1]) >= 0.8]
    assert len(pairs) == 780 and sorted(r.n_links for r in found) == [0] + [39] * 40


def test_mix_meets_its_targets(documents, texts):
    rows = mixing.copies_to_take(documents).collect()
    assert len(rows) == len(texts) and all(0 <= r.copies <= 2 for r in rows)
    assert sorted(rows) == sorted(mixing.copies_to_take(documents).collect())
    by_target = Counter()
    for r in rows:
        by_target[r.target] += r.size * r.copies
    assert sum(by_target) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(abs(taken - target) <= 0.35 * target for target, taken in by_target.items())


def test_cube_flight_keeps_both_totals():
    rng = np.random.default_rng(1)
    p, size = rng.random(500), rng.integers(1, 900, 500).astype(float)
    out = mixing.cube_flight(p, size, rng)
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert out.sum() == pytest.approx(p.sum()) and out @ size == pytest.approx(p @ size)


def test_packing_sends_only_the_tokens_that_a_cut_can_reach(spark):
    n, tail = 1000, packing.TAIL
    ids = np.arange(n, dtype="<u4")
    row = (1, 7, n, ids.astype("<u2").tobytes(), n, zlib.crc32(ids[:n - tail].tobytes()))
    tokens = spark.createDataFrame([row], "row long, doc_id long, doc_tokens long, rest binary, n_rest long, head_sum long")
    for anywhere, n_sent, cuts in (([], tail, [0, n - 50, n - 20, n]), ([n // packing.STEP], n, [0, 300, n - 20, n])):
        sent = packing._sent(tokens, anywhere).toPandas()
        assert (sent["n_sent"][0], len(sent["rest"][0])) == (n_sent, 2 * n_sent)
        for at, end in zip(cuts, cuts[1:]):
            piece = sent.assign(at=at, length=end - at, start=at, sequence_id=0, offset=0)
            assert next(packing._check_sums(iter([piece])))["ids_crc32"][0] == zlib.crc32(ids[at:end].tobytes())


def test_packed_pieces_hold_every_token_once(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, pieces = Tokenizer.from_file(path), packing.pack_documents(documents, path).collect()
    for doc_id, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for p in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start):
            assert p.start == at and p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes()) and p.doc_tokens == len(ids)
            at += p.length
        assert at == len(ids)
    used = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used[p.sequence_id]
        used[p.sequence_id] += p.length
    assert sum(n < packing.WINDOW for n in used.values()) <= 1 and max(used.values()) <= packing.WINDOW


def test_words_are_encoded_once_whatever_their_case_and_punctuation():
    from tokenizers import Tokenizer

    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer, self.texts = tokenizer, []

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            self.texts += texts
            return self.tokenizer.encode_batch_fast(texts, **options)

    tokenizer = Counting(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    odd = ["The cat, THE CAT; the cat...", "I'LL re-do 12ab.3 don't.", "\u00c9t\u00e9, e\u0301t\u00e9. H\u0331 \u0130stanbul \u03a3\u0391\u03a3!", " <|endoftext|>. \U0001f600? a\u00a0b", "..", None]
    words = packing.WordIds(tokenizer)
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [packing.END_ID] for t in odd]
    assert [ids.tolist() for ids in words.of(pd.Series(odd))] == expected
    assert " ".join(tokenizer.texts).split().count("cat") == 1


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    rng = random.Random(8)
    # made up: two vocabularies that never mix, so that the words before tell which one is used
    rows = [(k, " ".join(f"{'xy'[k % 2]}{int(rng.paretovariate(1)) % 300}" for _ in range(60))) for k in range(600)] + [(600, None), (601, "new words")]
    scored = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), passes=4).collect()
    counts = Counter()
    for k, text in rows:
        if zlib.crc32(str(k).encode()) % 10:
            counts.update([*language_model.tokens(text), b" "])
    total = sum(counts.values())
    for r in scored:
        words = [*language_model.tokens(rows[r.doc_id][1]), b" "]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.train_tokens) == (len(words), total) and r.base_score == pytest.approx(base)
    assert sum(r.score for r in scored if r.held_out) > sum(r.base_score for r in scored if r.held_out)


def test_unseen_words_share_the_probability_of_all_symbols_by_mass():
    rng = np.random.default_rng(4)
    size = language_model.START + 1
    weights = rng.normal(0, 1, (3 * language_model.SIZE + 1) * size).astype(np.float32)
    mass = rng.random(language_model.START)
    logs, weighted = language_model.log_probabilities(weights, rng.integers(0, size, (20, 2)), mass)
    assert np.allclose((10.0**logs).sum(1), 1, atol=1e-4)
    assert np.allclose(weighted, np.log10(10.0**logs.astype(float) @ mass), atol=1e-5)


def test_spot_signature_groups_are_those_of_all_pairs(documents, texts):
    spots = {r.doc_id: set(r.s) for r in documents.select("doc_id", spot_signatures.spot_signatures(documents.text).alias("s")).collect()}
    assert not spots[200] and spots[203] and spots[7] == spots[102]
    root = {k: k for k in spots}
    for a, b in combinations(sorted(spots), 2):
        union = spots[a] | spots[b]
        if spots[a] == spots[b] or len(spots[a] & spots[b]) >= 0.8 * len(union):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {k: new if v == old else v for k, v in root.items()}
    assert {r.doc_id: r.class_id for r in spot_signatures.near_duplicates(documents).collect()} == root


def test_repeated_passages_go_and_offsets_tell_where(documents, texts):
    for r in repeated_passages.remove_repeated_passages(documents).collect():
        text, kept, at = texts[r.doc_id] or "", "", 0
        for span in r.removed:
            kept, at = kept + text[at:span.start], span.end
        assert kept + text[at:] == (r.text or "")
        if r.doc_id in (100, 102):
            assert r.text == ""
        if r.doc_id < 60:
            assert not r.removed
        if r.doc_id == 105:
            assert len(r.text.split()) < 40


def test_passages_of_51_words_go_wherever_they_start(spark):
    rng = random.Random(6)
    plain = lambda n: ["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(3)) for _ in range(n)]
    rows = []
    for k in range(60):  # made up: the same passage after 20 and after k other words, in other lines
        passage = plain(51)
        rows += [(2 * k, " ".join(plain(20) + passage + plain(30))), (2 * k + 1, " ".join(plain(k) + passage[:30]) + "\n" + " ".join(passage[30:] + plain(25)))]
    out = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [k for k in range(60) if len(out[2 * k + 1].text.split()) > k + 25 + 26] == []
    assert all(out[2 * k].text == rows[2 * k][1] for k in range(60))


def test_archive_round_trip(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(web_archive, "CHUNK", 700)
    big = "<p>línea\r\n\r\nWARC/1.1\n\n" * 90
    pages = [(1, "http://a.example/x y", big), (2, None, big), (3, "u", ""), (4, "u\nv", None), (5, "u", "<p>small"), (6, "u", "<p>small"), (7, "u", big + "\n")]
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/warc")
    chunks = web_archive.read_archive(spark, f"{scratch_dir}/warc")
    data = {}
    for r in sorted(chunks.collect(), key=lambda r: (r.page_id, r.chunk_no)):
        assert len(r.data) <= 700
        data[r.page_id] = data.get(r.page_id, b"") + bytes(r.data)
    assert data == {k: b"" if k == 1 else (h or "").encode() for k, _, h in pages}
    for r in web_archive.archive_index(chunks).collect():
        payload = (pages[r.page_id - 1][2] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if r.page_id == 1 else ("response", None))


def test_main_text_model_on_held_out_pages():
    trees = main_text.content_model()
    x, y = main_text._labelled(100, 77)
    assert ((main_text.log_odds(trees, x) > 0) == (y > 0)).mean() > 0.98
    page = ('<div class="menu"><a href="/">Home</a></div><article><h1>A title</h1><p>One &amp; two,\n three. Four five six.<p>Next one, here.</article>'
            '<div id="comments"><p>I disagree.</p></div><footer>Rights</footer><script>x="</p>"</script>')
    assert main_text.main_texts([page, None, ""], trees) == ["A title\nOne & two, three. Four five six.\nNext one, here.", "", ""]


def test_pipeline_stages_take_null_and_repeated_ids(spark):
    rng = random.Random(9)
    a, b, c, d, e = (prose(rng, 80) for _ in range(5))
    # made up: a repeated row, one id with two texts, null ids with a text of their own, a repeated one and a copy of another row's
    rows = [(1, a), (1, a), (2, b), (2, c), (None, d), (None, e), (None, e), (None, a), (3, "too short")]
    docs = spark.createDataFrame([(*r, "en", "s") for r in rows], "doc_id long, text string, lang string, source string")
    plain = lambda out: Counter((r.doc_id, r.text) for r in out.collect())
    assert plain(corpus_pipeline.reject_low_quality(spark, docs, "")) == Counter(rows[:-1])
    assert plain(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")) == Counter({(1, a), (2, b), (2, c), (None, d), (None, e), (3, "too short")})
