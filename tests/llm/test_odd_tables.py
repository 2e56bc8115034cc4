"""Tables with clashing column names, missing languages and many entities of one shape; all rows are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm.decontamination import contamination
from tillroll.llm.quality_rules import jensen_shannon_distance, quality_measures
from tillroll.llm.surrogates import with_surrogates


def prose(rng: random.Random, common: str, n: int = 120) -> str:
    return " ".join(rng.choice(common.split()) if rng.random() < 0.4 else "".join(rng.choices("abcdeghilmnorstu", k=6))
                    for _ in range(n))


@pytest.fixture(scope="module")
def clashing(spark):
    rng = random.Random(2)
    text = prose(rng, "the of and to is in it")
    rows = [(1, text, 5, "a", "b", "c", "d", "e"), (2, text, 6, "a", "b", "c", "d", "e")]
    return spark.createDataFrame(rows, "doc_id long, text string, doc long, body string, row string, gone string, "
                                       "`n.removed` string, _map string")


def test_addresses_of_one_short_shape_all_get_their_own_surrogate(spark):
    """There are fewer surrogates of the same length than addresses."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    real = {f"{a}@{b}.co" for a in letters for b in letters[:12]}
    docs = spark.createDataFrame([(i, f"write to {x} now") for i, x in enumerate(sorted(real))], "doc_id long, text string")
    found = {r.text.split()[2] for r in with_surrogates(docs, "made-up key").collect()}
    assert len(found) == len(real) and not found & real and all(x.endswith(".co") for x in found)


def test_distances_judge_rare_and_missing_languages(spark):
    rng = random.Random(3)
    languages = {"en": "the of and to is in it that was for", "es": "el los las y del una con se su más"}
    rows = [(i, prose(rng, languages["en"]), "en") for i in range(40)] + [(i, prose(rng, languages["es"]), "es") for i in range(40, 46)]
    rows += [(56, prose(random.Random(1), languages["en"]), "en"), (57, prose(random.Random(1), languages["en"]).replace(" ", "/", 60), "en")]
    rows += [(50, prose(rng, languages["es"]), None), (51, prose(rng, languages["en"]), None), (52, "short text", "en"), (53, None, None),
             (55, prose(rng, "||| ### *** --- +++", 200).upper(), "es")]
    found = {r.doc_id: r for r in quality_measures(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i].kept and found[i].word_distance is not None for i in [*range(46), 50, 51])
    assert found[52].word_distance is None and found[53].class_distance is None
    assert found[57].n_words < found[56].n_words and found[57].word_distance == found[56].word_distance  # joined by strokes
    assert not found[55].kept
    some = F.array(F.lit(0.5), F.lit(0.5))
    none = spark.range(1).select(jensen_shannon_distance(some, F.lit(None).cast("array<double>")), jensen_shannon_distance(some, some))
    assert tuple(none.first()) == (None, 0.0)


def test_contamination_equals_a_search_for_every_window(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(12)]
    items = {i: rng.choices(words, k=rng.choice([0, 1, 3, 4, 9])) for i in range(25)}
    docs = {i: rng.choices(words, k=rng.randint(0, 40)) for i in range(60)}
    as_rows = [[(i, " ".join(x)) for i, x in table.items()] for table in (docs, items)]
    found = contamination(spark.createDataFrame(as_rows[0], "doc_id long, text string"),
                          spark.createDataFrame(as_rows[1], "item_id long, text string"), 4).collect()
    for r in found:
        text, hit, hits = docs[r.doc_id], set(), set()
        for item, passage in items.items():
            size = min(4, len(passage))
            windows = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)} if size else set()
            for at in range(len(text) - size + 1):
                if tuple(text[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    hits.add(item)
        assert (r.n_words, r.n_hit, sorted(r.item_ids)) == (len(text), len(hit), sorted(hits))
