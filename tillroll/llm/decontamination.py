"""Find benchmark passages in training documents by winnowed fingerprints.

Every window of ``length`` words is represented by the k-gram with the smallest
hash inside it (winnowing), so any shared span of at least ``length`` words
shares a fingerprint, at the same place in both texts. The fingerprints of the
documents meet those of the benchmark in a join, and each hit is extended to
the windows around it, which must match word for word.

A benchmark item shorter than ``length`` is one window of its own length. Such
short windows are looked up directly, once per length that occurs.

Only a bitmap of bounded size is broadcast. It spares the join the fingerprints
that no item has; the join itself is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import document_key, key_filter, read_documents, stored, whole_rows, with_results
from tillroll.llm.textarrays import (RangeHasher, TextBlock, Words, byte_class, find_words, inside_one_text, runs,
                                     text_blocks, window_hashes, window_minima)

GRAM = 5  # words in a fingerprint; a window of fewer words is its own fingerprint

# Digits, letters and everything outside ASCII; upper-case letters are lowered first.
WORD_BYTES = byte_class([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[0x41:0x5B] += 0x20


def _words(block: TextBlock) -> tuple[Words, np.ndarray]:
    words = find_words(block, WORD_BYTES)
    return words, RangeHasher(LOWERED[block.data])(words.starts, words.ends)


def _windows(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and whole hash of every window of ``length`` words."""
    inside = np.flatnonzero(inside_one_text(words.bounds, length))
    whole = window_hashes(hashes, length)
    if length <= GRAM:
        prints = whole
    else:
        grams = window_hashes(hashes, GRAM)
        prints = grams[window_minima(grams, length - GRAM + 1)]
    # the fingerprint of a short window must not meet those of longer ones
    return inside, prints[inside] ^ np.uint64(length), whole[inside]


def _item_windows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words, hashes = _words(block)
                sizes = np.diff(words.bounds)
                for n in sorted({min(int(s), length) for s in sizes if s}):
                    at, prints, whole = _windows(words, hashes, n)
                    item = np.searchsorted(words.bounds, at, side="right") - 1
                    own = (sizes[item] == n) | (n == length)
                    yield pa.RecordBatch.from_arrays([
                        batch.column("item_id").take(pa.array(block.first + item[own])),
                        pa.array(np.full(own.sum(), n, np.int32)),
                        pa.array(prints[own].view(np.int64)), pa.array(whole[own].view(np.int64))],
                        ["item_id", "words", "print", "window"])
    return rows


def _document_candidates(lengths: list[int], known):
    """Per document its word count, and the windows around each fingerprint the benchmark may have."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words, hashes = _words(block)
                found = []
                for n in lengths:
                    at, prints, whole = _windows(words, hashes, n)
                    hit = known.value(prints)
                    found.append((at[hit], np.full(hit.sum(), n), prints[hit], whole[hit]))
                at, n, prints, whole = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [
                    np.zeros(0, np.int64)] * 4
                text = np.searchsorted(words.bounds, at, side="right") - 1
                order = np.lexsort((at, text))
                offsets = pa.array(np.searchsorted(text[order], np.arange(len(block) + 1)).astype(np.int32))
                values = pa.StructArray.from_arrays([
                    pa.array((at - words.bounds[text])[order].astype(np.int32)), pa.array(n[order].astype(np.int32)),
                    pa.array(prints[order].view(np.int64)), pa.array(whole[order].view(np.int64))],
                    ["start", "words", "print", "window"])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc").slice(block.first, len(block)),
                    batch.column("body").slice(block.first, len(block)),
                    batch.column("doc_id").slice(block.first, len(block)),
                    pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(offsets, values)],
                    ["doc", "body", "doc_id", "n_words", "candidates"])
    return rows


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """One row per row of ``docs``: doc_id, body (a hash of the text), n_words, n_hit, item_ids, contaminated.

    ``n_hit`` counts the document's words inside any occurrence of a benchmark
    window, ``item_ids`` holds the items with such windows. Words are compared
    in lower case for A-Z and without punctuation. NULL and empty texts have no
    words and hit nothing, on either side. Items without an id still mark words
    but are not listed. An empty benchmark leaves every document clean. Other
    columns are ignored.
    """
    items = stored(benchmark.select("item_id", "text").mapInArrow(
        _item_windows(length), "item_id long, words int, print long, window long").distinct(), "item_windows")
    facts = items.agg(F.count("*"), F.collect_set("words")).first()
    known = key_filter(items.select("print").distinct(), "print", facts[0])
    scanned = stored(docs.select(document_key().alias("doc"), F.xxhash64("text").alias("body"),
                                 F.col("doc_id").cast("long").alias("doc_id"), "text")
                     .mapInArrow(_document_candidates(sorted(facts[1]), known),
                                 "doc long, body long, doc_id long, n_words long, candidates array<struct<"
                                 "start: int, words: int, print: long, window: long>>"), "candidates")
    windows = items.groupBy("words", "print", "window").agg(F.collect_set("item_id").alias("item_ids"))
    hits = (scanned.where("size(candidates) > 0").select("doc", "body", F.explode("candidates").alias("c"))
            .select("doc", "body", "c.*").distinct()
            .join(windows, ["words", "print", "window"]))
    end = F.col("start") + F.col("words")
    before = Window.partitionBy("doc", "body").orderBy("start", "words").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    per_doc = (hits.withColumn("fresh", fresh).groupBy("doc", "body")
               .agg(F.sum("fresh").alias("n_hit"),
                    F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids")))
    found = scanned.drop("candidates").join(per_doc, ["doc", "body"], "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return found.select("doc_id", "body", "n_words", n_hit.alias("n_hit"),
                        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
                        (n_hit > 0).alias("contaminated"))


def decontaminated(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """The rows of ``docs`` that share no window with the benchmark, with all their columns."""
    found = (contamination(docs, benchmark, length).where("contaminated")
             .select(document_key().alias("doc"), "body").distinct())
    return with_results(whole_rows(docs).join(found, ["doc", "body"], "left_anti"), docs.columns)


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark contamination of every document, by windows of ten words."""
    found = contamination(read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), length=10)
    items = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), "contaminated")
