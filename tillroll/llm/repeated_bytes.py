"""Remove every long byte string that occurs more than once in a corpus.

A byte goes if some string of ``length`` bytes covers it that also starts
anywhere else, in the same text or another. All occurrences go, the first
included; strings are judged on the input, not on what is left.

Windows that may recur are found by their anchors (see ``passages``). Around an
anchor, two segments agree for some bytes to its right and some to its left.
Suffix sorting the text right of the anchor, and the reversed text left of it,
puts the segments that agree longest side by side, so neighbours in the two
orders tell exactly which windows recur, without comparing all pairs. The sort
is a deep-shallow one (see ``suffix_order``), made for such groups of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.passages import Windows, compared, covered, recurring_segments, rewritten, units_of
from tillroll.llm.storage import read_documents
from tillroll.llm.suffix_order import deep_shallow_order
from tillroll.llm.textarrays import runs, text_blocks

VERDICT = "content long, froms array<int>, tos array<int>"


def _prefix_groups(prefixes: list[int]) -> Iterator[tuple[int, int, int]]:
    """(depth, first, last) of every maximal run of sorted strings that share ``depth`` bytes."""
    waiting: list[tuple[int, int]] = []
    for at in range(1, len(prefixes) + 1):
        depth, first = (prefixes[at] if at < len(prefixes) else -1), at - 1
        while waiting and waiting[-1][0] > depth:
            shared, first = waiting.pop()
            yield shared, first, at - 1
        if depth >= 0 and (not waiting or waiting[-1][0] < depth):
            waiting.append((depth, first))


def shared_windows(passages: list[bytes], anchors: list[int], length: int) -> list[list[tuple[int, int]]]:
    """For distinct passages with one anchor: which windows another passage holds too.

    Returns for each passage (first, last) window starts, relative to the passage.
    """
    right, agree_right = deep_shallow_order([p[a:] for p, a in zip(passages, anchors, strict=True)])
    left, agree_left = deep_shallow_order([p[:a][::-1] for p, a in zip(passages, anchors, strict=True)])
    rank = [0] * len(right)
    for at, i in enumerate(right):
        rank[i] = at
    found: list[list[tuple[int, int]]] = [[] for _ in passages]
    for before, first, last in _prefix_groups(agree_left):
        # all of these agree on `before` bytes left of the anchor; the best partner to the right is a neighbour
        ranks = sorted(rank[i] for i in left[first:last + 1])
        agree = [0, *(min(agree_right[a + 1:b + 1]) for a, b in zip(ranks, ranks[1:], strict=False)), 0]
        for k, at in enumerate(ranks):
            after = max(agree[k], agree[k + 1])
            i = right[at]
            if before + after >= length:
                anchor, windows = anchors[i], len(passages[i]) - length + 1
                begin, end = max(0, anchor - before), min(windows - 1, anchor - length + after)
                if begin <= end:
                    found[i].append((begin, end))
    return found


def _judge(length: int):
    def judge(table: pa.Table) -> pa.Table:
        anchor, content, copies = (table[c].to_numpy() for c in ("anchor", "content", "copies"))
        order = np.lexsort((content, anchor))
        lead, _ = runs(content[order])
        total = np.add.reduceat(copies[order], lead)
        lead = order[lead]
        passages = table["passage"].take(pa.array(lead)).to_pylist()
        anchor_at = table["anchor_at"].to_numpy()[lead].tolist()
        contents, froms, tos = content[lead], [], []
        for first, size in zip(*(x.tolist() for x in runs(anchor[lead])), strict=True):
            group = range(first, first + size)
            shared = shared_windows([passages[i] for i in group], [anchor_at[i] for i in group],
                                    length) if size > 1 else [[]]
            for i, spans in zip(group, shared, strict=True):
                if total[i] > 1:
                    spans = [(0, len(passages[i]) - length)]
                froms.append([a for a, _ in spans])
                tos.append([b + length for _, b in spans])
        return pa.table({"content": contents, "froms": pa.array(froms, pa.list_(pa.int32())),
                         "tos": pa.array(tos, pa.list_(pa.int32()))})
    return judge


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            units, data = units_of(block, "byte")
            gone = covered(units, block, batch)
            first, _ = runs(gone)
            first = first[gone[first]]
            first = np.union1d(first, block.bounds[:-1][np.diff(block.bounds) > 0][gone[
                block.bounds[:-1][np.diff(block.bounds) > 0]]])
            removed = np.concatenate(([0], np.cumsum(gone)))[block.bounds]
            kept, cuts = data[~gone].tobytes(), (block.bounds - removed).tolist()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(block.first, len(block)), pa.array(np.diff(block.bounds)),
                pa.array(np.diff(removed)), pa.array(np.diff(np.searchsorted(first, block.bounds))),
                pa.array([kept[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (runs removed) and the bytes kept.

    ``kept`` is binary, as a cut may fall inside a character. NULL and empty
    texts have no bytes; texts shorter than ``length`` never change. Rows
    repeated under one id and text count as separate places, so they remove
    each other. Other columns of ``docs`` are ignored.
    """
    segments, total = recurring_segments(docs, Windows("byte", length, gram=min(32, max(1, length // 4))))
    verdicts = compared(segments, total, _judge(length), VERDICT).where("size(froms) > 0")
    spans = (segments.select("content", "doc", "body", "start").join(verdicts, "content")
             .select("doc", "body", "start", F.explode(F.arrays_zip("froms", "tos")).alias("span"))
             .select("doc", "body", (F.col("start") + F.col("span.froms")).alias("from"),
                     (F.col("start") + F.col("span.tos")).alias("to")))
    return rewritten(docs, spans, _without_spans,
                     "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_byte_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated strings of 400 bytes does to each document."""
    found = remove_repeated_bytes(read_documents(spark, sf_dir), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
