"""Remove phrases that an earlier document, or an earlier place, already holds.

A phrase is a window of ``length`` consecutive words. Passages that may recur
are found by their anchors (see ``passages``). For every group of them the
recurring phrases are confirmed word by word and compiled into an Aho-Corasick
automaton; the group's passages then stream through it, which locates every
occurrence in one pass. Each group of anchors is one shard, so no automaton
grows with the corpus, and no text passes through a shard that cannot match it.

The first occurrence (smallest document id, then smallest position) stays, and
every word covered by a later one goes. What counts as an occurrence is judged
on the input, not on what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.passages import Windows, compared, covered, recurring_segments, rewritten
from tillroll.llm.storage import read_documents
from tillroll.llm.textarrays import RangeHasher, find_words, inside_one_text, text_blocks, window_hashes

VERDICT = "content long, first_doc long, first_body long, first_start int, froms array<int>, tos array<int>"


def _phrase_occurrences(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every place of a phrase that occurs at least twice: its first word, and the phrase's number.

    ``words`` numbers the words of all passages; ``bounds`` cuts it into passages.
    """
    hashes = window_hashes(words.astype(np.uint64), length)
    places = np.flatnonzero(inside_one_text(bounds, length))
    _, once, of, counts = np.unique(hashes[places], return_index=True, return_inverse=True, return_counts=True)
    recurring = places[once[counts > 1]]
    if not len(recurring):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = words.tolist()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for number, at in enumerate(recurring.tolist()):
        automaton.add_word(tuple(text[at:at + length]), number)
    automaton.make_automaton()
    holds = np.unique(np.searchsorted(bounds, places[np.isin(of, np.flatnonzero(counts > 1))], side="right") - 1)
    found: list[tuple[int, int]] = []
    for i in holds.tolist():
        begin = int(bounds[i])
        found.extend((begin + end, number) for end, number in automaton.iter(tuple(text[begin:bounds[i + 1]])))
    at, number = np.array(found, np.int64).reshape(-1, 2).T
    return at - length + 1, number


def _judge(length: int):
    """For each distinct passage of a shard: its first place, and which of its words a phrase covers
    that started earlier."""
    def judge(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        content, doc, body, start = (table[c].to_numpy() for c in ("content", "doc", "body", "start"))
        order = np.lexsort((start, body, doc, content))
        lead = order[np.flatnonzero(np.diff(content[order], prepend=content[order[0]] - 1))]
        rows = table.select(["passage"]).take(pa.array(lead))
        parts, bounds = [], [np.zeros(1, np.int64)]
        for block in text_blocks(rows["passage"]):
            words = find_words(block)
            parts.append(RangeHasher(block.data)(words.starts, words.ends))
            bounds.append(words.bounds[1:] + bounds[-1][-1])
        bounds = np.concatenate(bounds)
        _, words = np.unique(np.concatenate(parts), return_inverse=True)
        at, phrase = _phrase_occurrences(words, bounds, length)
        passage = np.searchsorted(bounds, at, side="right") - 1
        inner = at - bounds[passage]
        # the earliest place of each phrase, over the first places of the passages that hold it
        row = lead[passage]
        begin = start[row].astype(np.int64) + inner
        by_place = np.lexsort((begin, body[row], doc[row], phrase))
        leads = np.diff(phrase[by_place], prepend=-1) != 0
        first = by_place[np.maximum.accumulate(np.where(leads, np.arange(len(by_place)), 0))]
        repeated = np.zeros(len(at), bool)
        repeated[by_place] = ((doc[row][by_place] != doc[row][first]) | (body[row][by_place] != body[row][first])
                              | (begin[by_place] != begin[first]))
        gone = np.lexsort((inner[repeated], passage[repeated]))
        passage, inner = passage[repeated][gone], inner[repeated][gone]
        counts = np.bincount(passage, minlength=len(lead))
        offsets = pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
        return pa.table({
            "content": content[lead], "first_doc": doc[lead], "first_body": body[lead], "first_start": start[lead],
            "froms": pa.ListArray.from_arrays(offsets, pa.array(inner.astype(np.int32))),
            "tos": pa.ListArray.from_arrays(offsets, pa.array((inner + length).astype(np.int32)))})
    return judge


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            words = find_words(block)
            gone = covered(words, block, batch)
            data = block.data.tobytes()
            starts, ends = words.starts.tolist(), words.ends.tolist()
            kept_at = np.flatnonzero(~gone)
            cuts = np.searchsorted(kept_at, words.bounds)
            kept = [data[starts[i]:ends[i]] for i in kept_at.tolist()]
            texts = [b" ".join(kept[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
            total = np.diff(words.bounds)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(block.first, len(block)), pa.array(total),
                pa.array(total - np.diff(cuts)), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_phrases(docs: DataFrame, length: int = 20) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed and the kept words, joined by a space.

    NULL and empty texts have no words and come back empty; a text of fewer than
    ``length`` words is never changed. Rows repeated under one id and text are
    one document. Other columns of ``docs`` are ignored.
    """
    segments, total = recurring_segments(docs, Windows("word", length, gram=max(1, min(6, length // 3))))
    verdicts = compared(segments, total, _judge(length), VERDICT)
    is_first = (F.col("doc") == F.col("first_doc")) & (F.col("body") == F.col("first_body")) & (
        F.col("start") == F.col("first_start"))
    whole = F.array(F.struct(F.lit(0).alias("froms"), (F.col("windows") + length - 1).alias("tos")))
    spans = (segments.select("content", "doc", "body", "start", "windows").join(verdicts, "content")
             .select("doc", "body", "start", F.explode(
                 F.when(is_first, F.arrays_zip("froms", "tos")).otherwise(whole)).alias("span"))
             .select("doc", "body", (F.col("start") + F.col("span.froms")).alias("from"),
                     (F.col("start") + F.col("span.tos")).alias("to")))
    return rewritten(docs, spans, _without_spans, "doc_id long, n_words long, n_removed long, text string")


def repeated_phrase_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated 20-word phrases does to each document."""
    found = remove_repeated_phrases(read_documents(spark, sf_dir), length=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
