"""Quality rules: simple counts first, then how far a text's make-up is from its language.

Natural prose of one language uses its kinds of characters and its most common
words in stable shares. Menus, tables, shouted or symbol-ridden text and word
salad do not. Each document's histograms of character classes and of common
words are compared with those of its language by Jensen-Shannon distance (0:
equal, 1: nothing in common).

The references come from the corpus itself: every document of a language that
passes the base rules counts once. Short texts have noisy histograms: one is only
judged from a minimum length on, and the limit falls with the square root of the
length. Rare languages count like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import document_key, read_documents, stored, whole_rows, with_results
from tillroll.llm.textarrays import (NOT_SPACE, RangeHasher, TextBlock, byte_class, find_words, inside_one_text,
                                     join_hashes, text_blocks, window_hashes)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50  # words inside three-word windows that occur again
MIN_CHARS_FOR_CLASSES = 200
MIN_WORDS_FOR_COMMON = 80
# Limits for an endless text, and what the square root of the length adds to them.
MAX_CLASS_DISTANCE, CLASS_NOISE = 0.12, 2.0
MAX_WORD_DISTANCE, WORD_NOISE = 0.3, 1.0

# Very common words of English, French, German and Spanish; together one histogram for every language.
COMMON_WORDS = """
the of and to in is that it for was on are as with be by this have from or
le la les de des du et un une en que qui dans pour par sur au est ne pas
der die das und den von zu mit sich auf ein eine nicht im dem für ist als
el los las y una se del con no su al lo como más pero sus
""".split()

# Of these, words that tell the four languages apart.
TELLING_WORDS = {"en": "the of and to that", "fr": "les et du est dans une", "de": "der und das den nicht",
                 "es": "el los las y del una"}

SYMBOLS = byte_class(b"#*$%&|<>")
LETTERS = byte_class([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[0x41:0x5B] += 0x20

# Character classes: lower-case letters and digits, upper-case, white space, marks of ordinary text and
# contact data, other ASCII, outside ASCII.
CLASSES = 6
CLASS_OF = np.full(256, 4, np.int32)
CLASS_OF[[*range(0x61, 0x7B), *range(0x30, 0x3A)]] = 0
CLASS_OF[0x41:0x5B] = 1
CLASS_OF[[0x20, *range(0x09, 0x0E)]] = 2
CLASS_OF[list(b".,;:'\"-()?+@=/")] = 3
CLASS_OF[0x80:] = 5

MEASURES = ("doc long, body long, doc_id long, lang string, n_words long, n_letter_words long, word_chars long, n_symbols long, "
            "n_dup_lines long, n_repeat_words long, classes array<double>, common array<double>")


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many positions of each text are set."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs at least twice, and whether it is a later occurrence."""
    _, first, of, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return counts[of] > 1, later


def _duplicate_lines(block: TextBlock, hasher: RangeHasher) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    breaks = np.flatnonzero(block.data == 0x0A)
    filled = np.diff(block.bounds) > 0
    starts = np.union1d(block.bounds[:-1][filled], breaks + 1)
    starts = starts[starts < len(block.data)]
    ends = np.minimum(np.append(breaks, len(block.data))[np.searchsorted(breaks, starts)],
                      block.bounds[np.searchsorted(block.bounds, starts, side="right")])
    text = np.searchsorted(block.bounds, starts, side="right") - 1
    words_before = np.concatenate(([0], np.cumsum(NOT_SPACE[block.data])))
    said = words_before[ends] > words_before[starts]
    _, later = _repeats(join_hashes(hasher(starts[said], ends[said]), text[said].astype(np.uint64)))
    return np.bincount(text[said][later], minlength=len(block))


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray, texts: np.ndarray, length: int = 3) -> np.ndarray:
    """Words of each text inside a window of ``length`` words that occurs at least twice in it."""
    at = np.flatnonzero(inside_one_text(bounds, length))
    often, _ = _repeats(join_hashes(window_hashes(hashes, length)[at], texts[at].astype(np.uint64)))
    inside = np.zeros(len(hashes), bool)
    for step in range(length):
        inside[at[often] + step] = True
    return _per_text(inside, bounds)


def _common_word_keys() -> tuple[np.ndarray, np.ndarray]:
    data = "".join(COMMON_WORDS).encode()
    ends = np.cumsum([len(w.encode()) for w in COMMON_WORDS])
    keys = RangeHasher(np.frombuffer(data, np.uint8))(np.concatenate(([0], ends[:-1])), ends)
    order = np.argsort(keys)
    return keys[order], order


def _languages(given: pa.Array, common: np.ndarray) -> pa.Array:
    """The given languages; a missing one is guessed from common words, and stays empty if there are none."""
    counts = np.stack([common[:, [COMMON_WORDS.index(w) for w in words.split()]].sum(axis=1)
                       for words in TELLING_WORDS.values()], axis=1)
    guess = np.where(counts.any(axis=1), np.array(list(TELLING_WORDS))[counts.argmax(axis=1)], "")
    return pc.coalesce(given, pa.array(guess.tolist(), pa.string()))


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    common_keys, common_at = _common_word_keys()
    bins = len(COMMON_WORDS)
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            size = len(block)
            words, hasher = find_words(block), RangeHasher(block.data)
            hashes = hasher(words.starts, words.ends)
            text_of_byte = np.repeat(np.arange(size, dtype=np.int32), np.diff(block.bounds))
            classes = np.bincount(text_of_byte * CLASSES + CLASS_OF[block.data], minlength=size * CLASSES)
            plain = find_words(block, LETTERS)
            keys = RangeHasher(LOWERED[block.data])(plain.starts, plain.ends)
            near = np.minimum(np.searchsorted(common_keys, keys), bins - 1)
            known = common_keys[near] == keys
            common = np.bincount(plain.text_of()[known] * bins + common_at[near[known]], minlength=size * bins)
            letters = NOT_SPACE[block.data] & ((block.data & 0xC0) != 0x80)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(size + 1, dtype=np.int32) * n),
                                              pa.array(values.astype(np.float64)))
                     for n, values in ((CLASSES, classes), (bins, common))]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c).slice(block.first, size) for c in ("doc", "body", "doc_id")),
                _languages(batch.column("lang").slice(block.first, size), common.reshape(size, bins)),
                pa.array(np.diff(words.bounds)), pa.array(np.diff(plain.bounds)), pa.array(_per_text(letters, block.bounds)),
                pa.array(_per_text(SYMBOLS[block.data], block.bounds)), pa.array(_duplicate_lines(block, hasher)),
                pa.array(_repeated_words(hashes, words.bounds, words.text_of())), *lists],
                [c.split()[0] for c in MEASURES.split(", ")])


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.when(total > 0, F.transform(counts, lambda x: x / total))


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Distance between two arrays of shares, from 0 to 1; NULL if either is."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    total = F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)
    return F.when(total.isNotNull(), F.sqrt(F.greatest(F.lit(0.0), total / 2)))  # greatest() skips NULL


def _average(column: str, size: int) -> Column:
    return F.array(*[F.avg(F.col(column)[i]) for i in range(size)])


def _median(column: str, size: int) -> Column:
    """Junk that passes the base rules shifts averages of rare classes, but not medians."""
    return _shares(F.array(*[F.percentile_approx(F.col(column)[i], 0.5, 1000) for i in range(size)]))


def quality_measures(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with its counts, distances and verdict.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    repeated three-word windows. ``kept``: not so, and neither distance is above
    its limit. A text is compared with all that pass the base rules in its language,
    however few; a missing language is guessed from common words. A distance is
    NULL, and never rejects, if the text is too short for it. NULL and empty texts have no words and fail. Rows repeated in ``docs``
    are judged, and count for the references, each on their own.
    """
    source = docs.select(document_key().alias("doc"), F.xxhash64("text").alias("body"),
                         F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    chars = F.aggregate("classes", F.lit(0.0), lambda a, b: a + b)
    measured = stored(source.mapInArrow(_measures, MEASURES).withColumn("base_failed", failed)
                      .withColumn("classes", F.when(chars >= MIN_CHARS_FOR_CLASSES, _shares(F.col("classes"))))
                      .withColumn("common", F.when(F.col("n_letter_words") >= MIN_WORDS_FOR_COMMON, F.concat(
                          F.transform("common", lambda x: x / F.col("n_letter_words")),
                          F.array(1 - F.aggregate("common", F.lit(0.0), lambda a, b: a + b) / F.col("n_letter_words"))))),
                      "measures")
    # a row for each language; as a stored table it is broadcast only if it is measured to be small
    references = stored(measured.where("not base_failed").groupBy("lang")
                        .agg(_median("classes", CLASSES).alias("class_reference"),
                             _average("common", len(COMMON_WORDS) + 1).alias("common_reference")), "references")
    judged = (measured.join(references, "lang", "left")
              .withColumn("class_distance", jensen_shannon_distance(F.col("classes"), F.col("class_reference")))
              .withColumn("word_distance", jensen_shannon_distance(F.col("common"), F.col("common_reference"))))
    far = F.coalesce(
        F.col("class_distance") > MAX_CLASS_DISTANCE + CLASS_NOISE / F.sqrt("word_chars"), F.lit(False)) | F.coalesce(
        F.col("word_distance") > MAX_WORD_DISTANCE + WORD_NOISE / F.sqrt("n_words"), F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~far).select(
        "doc", "body", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "class_distance", "word_distance")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    kept = quality_measures(docs).where("kept").select("doc", "body").distinct()
    return with_results(whole_rows(docs).join(kept, ["doc", "body"], "left_semi"), docs.columns)


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, distances and verdict for every document."""
    return quality_measures(read_documents(spark, sf_dir)).drop("doc", "body")
