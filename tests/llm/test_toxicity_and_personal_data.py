"""Learned operators: accuracy on texts they have not seen, and exact pattern matches.

All texts, names and numbers here are made up for the tests.
"""

from __future__ import annotations

import re
import tracemalloc

import numpy as np

from sprig.llm.personal_data import (
    KINDS, PATTERNS, find_personal_data, mask_personal_data, passes, pattern_spans, personal_spans, train_tagger,
)
from sprig.llm.toxicity import fit_terms, score_toxicity, term_slots, train_toxicity

WORDS = [f"{a}{b}" for a in ("ba", "to", "ri", "ne", "su", "ko", "mi") for b in ("lan", "der", "pot", "sik", "rum", "vel")]


def _sentence(random, n: int = 30) -> list[str]:
    return list(random.choice(WORDS, n))


def _slots(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct slots of texts end to end, and where each text ends."""
    slots = [sorted({s for w in set(words) for s in term_slots(w)}) for words in texts]
    return np.concatenate(slots).astype(np.int32), np.cumsum([len(s) for s in slots])


def _accuracy(texts: list[list[str]], toxic: list[bool], training: int) -> float:
    model = fit_terms(*_slots(texts[:training]), np.array(toxic[:training]))
    terms, ends = _slots(texts[training:])
    known = np.isin(terms, model.slots)
    at = np.searchsorted(model.slots, terms[known])
    scores = model.scores(at, np.concatenate([[0], np.cumsum(known)])[ends])
    return ((scores >= 0.5) == np.array(toxic[training:])).mean()


def test_pairs_are_toxic_that_single_words_are_not():
    random, texts, toxic = np.random.default_rng(3), [], []
    for i in range(1600):
        pair = [("insult", "group"), ("insult", "tool"), ("praise", "group"), ("praise", "tool")][i % 4]
        texts.append(_sentence(random, 12) + list(pair))
        toxic.append(i % 4 == 0)
    assert _accuracy(texts, toxic, 1200) > 0.97


def test_words_that_say_nothing_by_themselves_are_toxic_together():
    # One in five texts is toxic: overall, of those with "quill", and of those with "marsh".
    kinds = [["quill", "marsh"]] + 4 * [["quill"]] + 4 * [["marsh"]] + 3 * [["clodpate"]] + 8 * [[]]
    random = np.random.default_rng(4)
    texts = [_sentence(random, 12) + kinds[i % 20] for i in range(4000)]
    toxic = [i % 20 in (0, 9, 10, 11) for i in range(4000)]
    assert _accuracy(texts, toxic, 3000) > 0.98


def test_scores_of_labelled_and_odd_texts(spark):
    random, rows = np.random.default_rng(5), []
    for i in range(400):
        words = _sentence(random) + (["clodpate"] if i % 5 == 0 else [])
        rows.append((" ".join(random.permutation(words)), int(i % 5 == 0)))
    model = train_toxicity(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    docs = spark.createDataFrame([(1, "you clodpate", 7), (2, "balan toder", 7), (3, None, 7), (4, "", 7)], "doc_id int, text string, score int")
    got = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert got[1] > 0.5 > 0.3 > got[2] and got[3] == got[4] and 0 <= got[3] <= 1
    none = train_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert {r.score for r in score_toxicity(docs, none).collect()} == {0.5}


def _plain_spans(text: str) -> list[tuple[int, int, int]]:
    plain = {**PATTERNS, "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")}
    return sorted(
        (m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in plain[kind].finditer(text) if passes(kind, m[0])
    )


def test_pattern_matches_equal_a_plain_search():
    random = np.random.default_rng(9)
    parts = ["a@b.c", "@", ".", "x_1%+", "@d-e.f.g", " ", "1.2.3.4", "256.1.1.1", ".0255", "4111 1111-1111 1111", "+1 (555) 010-9999",
             "+", "-", "5", "12345678901", "é", "\n", ")", "a@b"]
    for _ in range(4000):
        text = "".join(random.choice(parts, random.integers(0, 9)))
        assert pattern_spans(text)[0] == _plain_spans(text), text
    assert pattern_spans("7" * 20000 + "a" * 20000 + "@")[0] == []


def _samples(random, n: int) -> list[str]:
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "6011000990139424"]
    values = [
        lambda: f"{random.choice(WORDS)}{random.integers(99)}@mail{random.integers(9)}.example.com",
        lambda: ".".join(str(x) for x in random.integers(1, 255, 4)),
        lambda: random.choice(cards),
        lambda: f"+1 ({random.integers(100, 999)}) 555-{random.integers(1000, 9999)}",
    ]
    return [" ".join([*_sentence(random, 12), values[i % 4](), *_sentence(random, 12)]) for i in range(n)]


def test_tagger_splits_what_patterns_take_as_one(spark):
    tagger = train_tagger(_samples(np.random.default_rng(1), 600), steps=160)
    samples = _samples(np.random.default_rng(7), 80)
    values = [s[a:b] for s in samples for a, _, b in pattern_spans(s)[0]]
    texts = {i: f"balan {a} {b} toder" for i, (a, b) in enumerate(zip(values, values[2:] + values[:2]))}
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in find_personal_data(docs, tagger).collect()}
    whole = sum(" ".join(t[s.start : s.end] for s in found[i]) == t[6:-6] for i, t in texts.items())
    patterns = sum(" ".join(t[a:b] for a, _, b in pattern_spans(t)[0]) == t[6:-6] for t in texts.values())
    assert whole >= 0.7 * len(texts) and whole > patterns
    assert any(s.added for spans in found.values() for s in spans)


def test_tagger_finds_numbers_written_in_other_ways(spark):
    tagger = train_tagger(_samples(np.random.default_rng(1), 600))
    random = np.random.default_rng(11)
    written = {"phone": ["({}) 555-{}", "{}-555-{}"], "card": ["4111.1111.1111.1111", "5500.0055.5555.5559"]}
    texts, places = [], []
    for i in range(120):
        kind = "phone" if i % 3 else "card"
        value = str(random.choice(written[kind])).format(random.integers(200, 999), random.integers(1000, 9999))
        before = " ".join(_sentence(random, 8)) + " "
        texts.append(f"{before}{value} {' '.join(_sentence(random, 8))}")
        places.append((len(before), KINDS.index(kind), len(before) + len(value)))
    found = list(personal_spans(texts, tagger))
    assert not any(base for base, _ in found)
    assert np.mean([added == [place] for (_, added), place in zip(found, places)]) >= 0.8
    # Made-up numbers that are no personal data: amounts, dates, versions and bare digits.
    others = ["12.50", "2024-01-15", "1 000 000", "3.14.15", "5550109999", "1234.5678.9012.3456", "10-12"]
    plain = [" ".join([*_sentence(random, 8), str(random.choice(others)), *_sentence(random, 8)]) for _ in range(120)]
    assert sum(bool(added) for _, added in personal_spans(plain, tagger)) == 0


def test_personal_data_of_odd_rows(spark):
    tagger = train_tagger(_samples(np.random.default_rng(1), 100), steps=4)
    rows = [(1, "to 4111111111111111 toder", "x"), (2, None, "x"), (3, "", "x"), (4, "balan toder 12", "x")]
    rows += [(5, "to a1@b.example now", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = [(r.doc_id, [(s.kind, s.start, s.end, s.added) for s in r.spans]) for r in find_personal_data(docs, tagger).collect()]
    email = (5, [("email", 3, 15, False)])
    assert sorted(found) == [(1, [("card", 3, 19, False)]), (2, []), (3, []), (4, []), email, email]
    masked = {r.doc_id: r.text for r in mask_personal_data(docs, tagger).collect()}
    assert masked == {1: "to [card] toder", 2: None, 3: "", 4: "balan toder 12", 5: "to [email] now"}
    assert find_personal_data(docs.limit(0), tagger).count() == 0


def test_a_text_full_of_numbers_needs_little_memory():
    tagger = train_tagger([], steps=1)
    text = "made-up number 12 34 in a long table\n" * 2000
    tracemalloc.start()
    try:
        assert len(list(personal_spans([text], tagger))) == 1
        assert tracemalloc.get_traced_memory()[1] < 60 << 20
    finally:
        tracemalloc.stop()
