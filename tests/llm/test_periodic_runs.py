"""Periodic runs against a search that tries every place and period, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from tillroll.llm.periodic_runs import collapse_periodic_runs, periodic_run_report


def brute_force_runs(words: list[str], min_words: int = 6, min_periods: int = 4) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, min_periods * period):
                found.setdefault((start, length), period)  # smaller periods come first
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    texts: list[str | None] = [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "ab " * 900, "x y " * 5 + "x",
                               "a b a b a b a b\tc a b a b a b a b a", "  ä ß ä ß ä ß ä ß \n", "a b c " * 3 + "a b",
                               "the cat sat on the mat", "a a b " * 40 + "a a a a a a a"]
    for _ in range(150):
        words = []
        while len(words) < rng.randint(5, 120):
            piece = rng.choices("abcdé日", k=rng.randint(1, 6))
            words += piece * rng.choice([1, 1, 3, 4, 5, 9]) + piece[:rng.randint(0, 3)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts


@pytest.fixture(scope="module")
def rows(spark):
    texts = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, runs string").repartition(3)
    return dict(texts), docs


def collapsed(words: list[str], found: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_every_run_is_found_and_collapsed(rows):
    texts, docs = rows
    found = {r.doc_id: r for r in collapse_periodic_runs(docs).collect()}
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        words = (text or "").split()
        expected = brute_force_runs(words)
        assert [tuple(r) for r in found[doc].runs] == expected, text
        assert (found[doc].n_words, found[doc].text) == (len(words), collapsed(words, expected))


def test_report_names_the_run_with_the_most_periods(rows):
    texts, docs = rows
    for r in periodic_run_report(docs).collect():
        words = (texts[r.doc_id] or "").split()
        expected = brute_force_runs(words)
        best = min(expected, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(expected), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if expected else None)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in expected)
        assert r.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(collapsed(words, expected).encode()).hexdigest()


def test_a_very_long_text_an_empty_table_and_repeated_rows(spark):
    rng = random.Random(4)
    words = [str(rng.randint(0, 30_000)) for _ in range(200_000)]
    words[50_000:90_000] = (words[:7] * 6_000)[:40_000]
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, " ".join(words)), (1, "a " * 9), (1, "a " * 9)], schema)
    found = collapse_periodic_runs(docs).orderBy("doc_id").collect()
    start, length, period = found[0].runs[0]
    assert period == 7 and start <= 50_000 and start + length >= 90_000
    assert [(r.doc_id, r.text) for r in found[1:]] == [(1, "a"), (1, "a")]
    assert periodic_run_report(docs.limit(0)).count() == 0
