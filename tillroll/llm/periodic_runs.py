"""Periodic runs in texts: the same few words over and over, found and collapsed.

A *run* is a stretch of words with smallest period q, repeated at least four times,
that no neighbouring word continues. Runs come from broken generators, scraped menus
and stuck keys; one period is enough to learn from.

The search is that of branching tandem repeats in an enhanced suffix array. Suffixes
that share exactly d words form an interval of the array, cut by boundaries of common
prefix d into children. Two suffixes of different children that start d words apart
make a *square*, the same d words twice, which cannot be moved to the right. It is found by
looking up, for the suffixes on the smaller side of each boundary, whether the place d
words further or back lies on the other side. Each square is then rotated to the left
as far as its period holds, which gives the run; squares of a multiple of the period
give the same run and are merged into it.

Only words that occur often enough within a stretch can be part of a run. All others cut
the text first, so ordinary prose never gets into the suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.suffix_ranks import neighbour_prefixes, prefix_ranks, suffix_array
from tillroll.llm.textarrays import RangeHasher, TextBlock, Words, find_words, join_hashes, runs, text_blocks

MIN_WORDS = 6
MIN_PERIODS = 4


def _frequent_stretches(words: np.ndarray, text: np.ndarray, min_words: int,
                        min_periods: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may lie in a run, and the stretch of each.

    A run's words all occur ``min_periods`` times inside it, so a word that is rarer in
    its stretch ends the stretch. Cutting makes others rare; it goes on while it pays.
    """
    at, stretch = np.arange(len(words)), text
    while len(at):
        _, word, copies = np.unique(join_hashes(words[at], stretch.astype(np.uint64)), return_inverse=True,
                                    return_counts=True)
        often = copies[word] >= min_periods
        kept, inside = at[often], stretch[often]
        cut = np.ones(len(kept), bool)
        cut[1:] = (kept[1:] != kept[:-1] + 1) | (inside[1:] != inside[:-1])
        stretch = np.cumsum(cut) - 1
        long = np.bincount(stretch)[stretch] >= min_words if len(kept) else cut
        before, at, stretch = len(at), kept[long], stretch[long]
        if len(at) > 0.9 * before:
            break
    return at, stretch


def _boundary_sides(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each boundary of the suffix array, where the child before it begins and the interval after it ends."""
    depths = shared.tolist()
    begin, end, waiting = [0] * len(depths), [len(depths)] * len(depths), []
    for k, depth in enumerate(depths):
        while waiting and depths[waiting[-1]] > depth:
            end[waiting.pop()] = k
        begin[k] = waiting[-1] if waiting else 0
        waiting.append(k)
    return np.array(begin), np.array(end)


def _branching_squares(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that cannot be moved to the right."""
    suffixes, place = suffix_array(ranks), ranks[-1]
    shared = neighbour_prefixes(ranks, suffixes)
    begin, end = _boundary_sides(shared)
    cut = np.flatnonzero(shared > 0)
    begin, end, depth = begin[cut], end[cut], shared[cut]
    left_is_small = cut - begin <= end - cut
    low, high = np.where(left_is_small, begin, cut), np.where(left_is_small, cut, end)
    other_low, other_high = np.where(left_is_small, cut, begin), np.where(left_is_small, end, cut)
    size = high - low
    boundary = np.repeat(np.arange(len(cut)), size)
    one = suffixes[np.arange(len(boundary)) - np.repeat(np.cumsum(size) - size, size) + low[boundary]]
    starts, periods = [], []
    for direction in (1, -1):
        other = one + direction * depth[boundary]
        known = (other >= 0) & (other < len(place))
        rank = place[np.where(known, other, 0)]
        found = known & (rank >= other_low[boundary]) & (rank < other_high[boundary])
        starts.append(np.minimum(one, other)[found])
        periods.append(depth[boundary][found])
    return np.concatenate(starts), np.concatenate(periods)


def maximal_runs(symbols: np.ndarray, min_words: int = MIN_WORDS,
                 min_periods: int = MIN_PERIODS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start, then period; the last symbol must be unique."""
    ranks = prefix_ranks(symbols)
    start, period = _branching_squares(ranks)
    end = start + 2 * period
    for level in range(len(ranks) - 2, -1, -1):  # rotate to the left
        back = start - (1 << level)
        same = (back >= 0) & (ranks[level][back] == ranks[level][back + period])
        start = np.where(same, back, start)
    enough = end - start >= np.maximum(min_words, min_periods * period)
    start, end, period = start[enough], end[enough], period[enough]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _runs_of_block(block: TextBlock, words: Words, min_words: int, min_periods: int) -> tuple[np.ndarray, ...]:
    """First word (within the block), length and period of all runs of a block."""
    hashes = RangeHasher(block.data)(words.starts, words.ends)
    at, stretch = _frequent_stretches(hashes, words.text_of(), min_words, min_periods)
    if not len(at):
        return at, at, at
    _, stretch = np.unique(stretch, return_inverse=True)
    _, word = np.unique(join_hashes(hashes[at], stretch.astype(np.uint64)), return_inverse=True)
    # each stretch ends with a symbol of its own, so nothing reaches from one into the next
    place = np.arange(len(at)) + stretch
    symbols = np.full(len(at) + stretch[-1] + 1, -1)
    symbols[place] = word
    ends = np.flatnonzero(symbols < 0)
    symbols[ends] = len(at) + np.arange(len(ends))
    start, length, period = maximal_runs(symbols, min_words, min_periods)
    return at[np.searchsorted(place, start)], length, period


def _collapsed(block: TextBlock, words: Words, gone: np.ndarray) -> pa.Array:
    """The words that stay, joined by one space."""
    kept = np.flatnonzero(~gone)
    first = np.searchsorted(kept, words.bounds)
    leads = first[:-1][np.diff(first) > 0]
    spaces = np.delete(words.starts[kept], leads) - 1  # words of one text have a separator between them
    depth = np.zeros(len(block.data) + 1, np.int8)
    depth[words.starts[kept]] += 1
    depth[words.ends[kept]] -= 1
    stays = np.cumsum(depth[:-1], dtype=np.int8) > 0
    stays[spaces] = True
    data = block.data.copy()
    data[spaces] = 0x20
    sizes = np.concatenate((np.zeros(1, np.int64), np.cumsum(stays)))[block.bounds]
    return pa.Array.from_buffers(pa.large_string(), len(block), [
        None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[stays])]).cast(pa.string())


def _collapse(min_words: int, min_periods: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words = find_words(block)
                first, length, period = _runs_of_block(block, words, min_words, min_periods)
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, first + period, 1)
                np.add.at(depth, first + length, -1)
                text = np.searchsorted(words.bounds, first, side="right") - 1
                offsets = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
                found = pa.StructArray.from_arrays(
                    [pa.array(first - words.bounds[text]), pa.array(length), pa.array(period)],
                    ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(block.first, len(block)), pa.array(np.diff(words.bounds)),
                    pa.ListArray.from_arrays(pa.array(offsets), found),
                    _collapsed(block, words, np.cumsum(depth[:-1]) > 0)], ["doc_id", "n_words", "runs", "text"])
    return rows


def collapse_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, runs and the text with each run cut to its first period.

    ``runs`` lists start (word number from 0), length and period, by start, then period.
    Words are separated by white space and joined by one space in the result. NULL, empty
    and blank texts have no words and come back empty. Repeated rows and NULL ids are kept
    as they are; other columns of ``docs`` are ignored. A text is searched whole however long it
    is, in memory that grows with its repeated part.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_collapse(min_words, min_periods),
                        "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"))


# the run with the most periods; of equals the first one
_STRONGEST = """aggregate(runs, cast(NULL as struct<start:long,length:long,period:long>), (best, run) ->
    CASE WHEN best IS NULL OR run.length * best.period > best.length * run.period THEN run ELSE best END)"""


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """For every document its number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return (collapse_periodic_runs(docs).withColumn("best", F.expr(_STRONGEST))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("text", 256).alias("collapsed_sha256")))
