"""Recurring passages: where windows of n units of text occur more than once.

Comparing every window of a corpus with every other would move many times the
corpus. Instead each window is represented by the k-gram with the smallest hash
inside it, its *anchor*. Equal windows have the same anchor at the same place,
and neighbouring windows mostly share one, so a text falls into *segments*: the
run of windows that one anchor represents, and the text they cover. Windows can
only be equal if they lie in segments with the same anchor, which makes the
anchor a shuffle key that loses nothing.

1. Count anchors; those that occur once cannot hold a repeated window.
2. Store the segments of the other anchors: each place, and the text of each
   distinct segment once per block of rows.
3. Group the distinct segments by anchor. The caller's function then compares
   them exactly and returns the parts to remove.
4. Join those parts back to every place and rewrite each document once.

Copies of a segment meet in step 3 as one row per block, so a text copied a
million times does not gather in one task; the join of step 4 is an ordinary
one whose large keys adaptive execution can split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import key_filter, keyed, stored
from tillroll.llm.textarrays import (RangeHasher, TextBlock, Words, find_words, inside_one_text, runs, text_blocks,
                                     window_hashes, window_minima)

SEGMENTS_PER_GROUP = 40_000  # about 8 to 25 MB of text in one task's memory

SEGMENT_SCHEMA = ("anchor long, content long, doc long, body long, start int, windows int, anchor_at int, "
                  "copies int, passage binary")


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` units (words or bytes), anchored by k-grams of ``gram`` units."""

    unit: str
    length: int
    gram: int


@dataclass
class Segments:
    """Segments of a block; ``first`` and ``anchor_at`` count units within the block."""

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor_at: np.ndarray
    anchor: np.ndarray


def units_of(block: TextBlock, unit: str) -> tuple[Words, np.ndarray]:
    """The block's units and the items to hash: word hashes, or the bytes themselves."""
    if unit == "byte":
        at = np.arange(len(block.data) + 1)
        return Words(at[:-1], at[1:], block.bounds), block.data
    words = find_words(block)
    return words, RangeHasher(block.data)(words.starts, words.ends)


def find_segments(units: Words, items: np.ndarray, spec: Windows) -> Segments:
    if spec.unit == "byte":
        last = np.arange(max(0, len(items) - spec.gram + 1))
        grams = RangeHasher(items)(last, last + spec.gram)
    else:
        grams = window_hashes(items, spec.gram)
    anchors = window_minima(grams, spec.length - spec.gram + 1)
    anchors = np.where(inside_one_text(units.bounds, spec.length), anchors, -1) if len(anchors) else anchors
    first, count = runs(anchors)
    used = anchors[first] >= 0 if len(first) else np.zeros(0, bool)
    first, count = first[used], count[used]
    at = anchors[first]
    text = np.searchsorted(units.bounds, first, side="right") - 1
    return Segments(text, first, count, at, grams[at])


def _anchor_counts(spec: Windows):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_segments(*units_of(block, spec.unit), spec).anchor
                     for block in text_blocks(batch.column("text"))]
            keys, copies = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(copies)], ["anchor", "copies"])
    return count


def _segment_rows(spec: Windows, recurring):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, bodies = batch.column("doc").to_numpy(), batch.column("body").to_numpy()
            for block in text_blocks(batch.column("text")):
                units, items = units_of(block, spec.unit)
                found = find_segments(units, items, spec)
                keep = np.flatnonzero(recurring.value(found.anchor))
                first, windows = found.first[keep], found.windows[keep]
                last = first + windows + spec.length - 1
                content = RangeHasher(items)(first, last) ^ windows.astype(np.uint64)
                content = content.view(np.int64)
                row = block.first + found.text[keep]
                # the text goes along once for each content of the block, with its smallest place
                order = np.lexsort((first, bodies[row], docs[row], content))
                lead, copies = runs(content[order])
                once = order[lead]
                passages: list[bytes | None] = [None] * len(keep)
                data = block.data.tobytes()
                begins, ends = units.starts[first], units.ends[last - 1]
                for i in once.tolist():
                    passages[i] = data[begins[i]:ends[i]]
                marked = np.zeros(len(keep), np.int32)
                marked[once] = copies
                yield pa.RecordBatch.from_arrays([
                    pa.array(found.anchor[keep].view(np.int64)), pa.array(content),
                    pa.array(docs[row]), pa.array(bodies[row]),
                    pa.array((first - units.bounds[found.text[keep]]).astype(np.int32)),
                    pa.array(windows.astype(np.int32)),
                    pa.array((found.anchor_at[keep] - first).astype(np.int32)),
                    pa.array(marked), pa.array(passages, pa.binary())],
                    ["anchor", "content", "doc", "body", "start", "windows", "anchor_at", "copies", "passage"])
    return rows


def recurring_segments(docs: DataFrame, spec: Windows) -> tuple[DataFrame, int]:
    """Steps 1 and 2: the stored segments whose anchor occurs again, and how many there are.

    ``passage`` is set on the earliest place of each content in a block of rows;
    ``copies`` counts the places it stands for and is 0 on the others.
    """
    anchors = (docs.select("text").mapInArrow(_anchor_counts(spec), "anchor long, copies long")
               .groupBy("anchor").agg(F.sum("copies").alias("copies")).where("copies > 1"))
    anchors = stored(anchors, "anchors")
    found = anchors.agg(F.count("*"), F.coalesce(F.sum("copies"), F.lit(0))).first()
    recurring = key_filter(anchors, "anchor", found[0])
    rows = keyed(docs).select("doc", "body", "text").mapInArrow(_segment_rows(spec, recurring), SEGMENT_SCHEMA)
    return stored(rows, "segments"), int(found[1])


def compared(segments: DataFrame, total: int, compare: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Step 3: hand all distinct segments of an anchor to ``compare`` in one group."""
    groups = max(1, -(-total // SEGMENTS_PER_GROUP))
    return (segments.where("passage is not null")
            .groupBy(F.pmod(F.shiftright("anchor", 20), F.lit(groups)).alias("shard"))
            .applyInArrow(compare, schema))


def rewritten(docs: DataFrame, spans: DataFrame, rewrite, schema: str) -> DataFrame:
    """Step 4: give each document its spans (``from``, ``to`` in units) and rewrite it."""
    per_doc = spans.groupBy("doc", "body").agg(F.collect_list("from").alias("froms"), F.collect_list("to").alias("tos"))
    return (keyed(docs).join(per_doc, ["doc", "body"], "left").select("doc_id", "text", "froms", "tos")
            .mapInArrow(rewrite, schema))


def covered(units: Words, block: TextBlock, batch: pa.RecordBatch) -> np.ndarray:
    """Which units of a block lie inside the spans of their documents."""
    froms = batch.column("froms").slice(block.first, len(block))
    tos = batch.column("tos").slice(block.first, len(block))
    depth = np.zeros(len(units) + 1, np.int64)
    counts = froms.value_lengths().fill_null(0).to_numpy()
    base = np.repeat(units.bounds[:-1], counts)
    np.add.at(depth, base + froms.flatten().to_numpy(), 1)
    np.add.at(depth, base + tos.flatten().to_numpy(), -1)
    return np.cumsum(depth[:-1]) > 0
