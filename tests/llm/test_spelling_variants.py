"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tillroll.llm.spelling_variants import near_words, spelling_variant_report, spelling_variants, vocabulary


def neighbours(word: str, known: set[str], letters: str) -> set[str]:
    found = {word[:i] + word[i + 1:] for i in range(len(word))}
    for c in letters:
        found |= {word[:i] + c + word[i:] for i in range(len(word) + 1)}
        found |= {word[:i] + c + word[i + 1:] for i in range(len(word))}
    return (found & known) - {word}


def made_up_words() -> dict[str, int]:
    rng = random.Random(6)
    words = {"".join(rng.choices("abcé", k=rng.randint(5, 7))) for _ in range(900)}
    words |= {"common" + "".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(900)}
    words |= {"aaaaa", "aaaaaa", "aaaaaaa", "aabaa", "x" * 300, "x" * 299, "x" * 150 + "y" + "x" * 149}
    return {w: rng.choice([3, 4, 8, 16, 40, 900]) for w in sorted(words)}


@pytest.mark.parametrize("shard_words", [100, 1 << 14])
def test_every_near_word_is_found(spark, shard_words):
    words = made_up_words()
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    found = Counter((r.word, r.near, r.near_n) for r in near_words(table, shard_words).collect())
    known = set(words)
    expected = {(w, near, words[near]) for w in words for near in neighbours(w, known, "abcdefghéxy")}
    assert set(found) == expected and max(found.values()) == 1


def test_forms_and_roots(spark):
    words = made_up_words()
    table = spark.createDataFrame([*words.items(), (None, 5)], "word string, n long")
    rows = {r.word: r for r in spelling_variants(table).collect()}
    assert rows.keys() == words.keys()
    known, forms = set(words), {}
    for w, n in words.items():
        near = neighbours(w, known, "abcdefghéxy")
        best = min(near, key=lambda x: (-words[x], x), default=None)
        forms[w] = best if best and words[best] >= 2 * n else None
        assert (rows[w].form, rows[w].n, rows[w].n_near) == (forms[w], n, len(near))
        assert rows[w].form_n == words.get(forms[w])
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        assert rows[w].root == root


def test_words_of_texts(spark):
    docs = spark.createDataFrame([
        (1, "Gardens GARDENS gardens, gardens; gardens gardens gadrens"), (2, "garden-Garden garden\ngardns gardns gardns"),
        (3, None), (4, ""), (5, "ÉTUDE étude étudE étude ÷tude 12345 tiny tiny tiny"), (5, "étude")],
        "doc_id long, text string")
    assert {r.word: r.n for r in vocabulary(docs).collect()} == {"gardens": 6, "garden": 3, "gardns": 3, "étude": 4}
    rows = {r.word: tuple(r)[1:] for r in spelling_variant_report(docs).collect()}
    assert rows["garden"] == ("gardens", "gardens", 3, 1, 6) and rows["gardns"] == ("gardens", "gardens", 3, 1, 6)
    assert rows["étude"] == (None, "étude", 4, 0, None)
    assert spelling_variant_report(docs.limit(0)).count() == 0
