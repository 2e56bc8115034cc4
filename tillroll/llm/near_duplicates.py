"""Groups of near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its 5-word shingles. Two documents are linked if the
sets share at least 75 % of their union; linked documents form components.

1. Documents with equal sets become one *class*, so copies cost one row each.
2. Every class gets a MinHash signature. The forest sorts the classes by several
   disjoint parts of it (its trees). Classes whose parts begin alike lie side by
   side; a run that shares the first values is a *region*.
3. A region usually holds one group of near copies, so each class is first
   compared with one other: the smallest it meets in any region. Pairs are
   confirmed on the full shingle sets, and links joined to components.
4. In regions whose members are still apart, neighbours in sorted order are
   compared: they share the longest prefix, however deep the region is.
5. Members that could still link two components are found exactly. Shingles are
   ordered by rarity, those of a single component first. Two sets that share
   75 % must then share one of their first shingles, so only documents that do
   are compared. No region is too large for this, and none is cut.

With 32 trees that begin with four values, a pair at exactly 75 % shares no
region with a probability of 5 in a million. Pairs whose signatures agree in less
than 58 % are not confirmed; that misses one pair at 75 % in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.storage import document_key, key_filter, read_documents, stored, whole_rows, with_results
from tillroll.llm.textarrays import (RangeHasher, TextBlock, find_words, inside_one_text, join_hashes, scramble,
                                     text_blocks, window_hashes)

TREES, DEPTH, MORE_DEPTH = 32, 4, 3
BATCH_SHINGLES = 1 << 18  # rows that a task hands over at once
LEAST_AGREEMENT = 0.58  # of the signature, at 75 % similarity missed once in 100,000 pairs

LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[0x41:0x5B] += 0x20

_MULTIPLIERS = np.random.default_rng(5).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)


def shingle_sets(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, one after another, and the texts' bounds in them.

    A text with fewer words than ``size`` has its whole word sequence as one shingle.
    """
    words = find_words(block)
    hashes = RangeHasher(LOWERED[block.data])(words.starts, words.ends)
    at = np.flatnonzero(inside_one_text(words.bounds, size))
    shingles, text = window_hashes(hashes, size)[at], np.searchsorted(words.bounds, at, side="right") - 1
    short = np.flatnonzero((np.diff(words.bounds) > 0) & (np.diff(words.bounds) < size))
    if len(short):
        whole = RangeHasher(hashes)(words.bounds[short], words.bounds[short + 1])
        shingles, text = np.concatenate((shingles, whole)), np.concatenate((text, short))
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(block) + 1))


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of 32-bit minima for each set; zeros for an empty one."""
    out = np.zeros((len(bounds) - 1, len(_MULTIPLIERS)), np.uint32)
    filled = np.flatnonzero(np.diff(bounds))
    for i, factor in enumerate(_MULTIPLIERS if len(filled) else ()):
        least = np.minimum.reduceat(shingles * factor, bounds[filled])
        out[filled, i] = scramble(least) >> np.uint64(32)
    return out


def _document_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                shingles, bounds = shingle_sets(block, size)
                key = RangeHasher(shingles)(bounds[:-1], bounds[1:])
                check = np.concatenate((np.zeros(1, np.uint64), np.cumsum(scramble(shingles))))[bounds]
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).slice(block.first, len(block)) for c in ("doc", "body", "doc_id")),
                    pa.array(np.diff(bounds)), pa.array(key.view(np.int64)), pa.array(np.diff(check).view(np.int64)),
                    pa.array([x.tobytes() for x in signatures(shingles, bounds)], pa.binary())],
                    ["doc", "body", "doc_id", "n_shingles", "set_key", "set_check", "signature"])
    return rows


def _prefixes(batch: pa.RecordBatch) -> list[np.ndarray]:
    """For each class and tree the hash of its first values, then of ever longer prefixes."""
    column = batch.column("signature")
    data = np.frombuffer(b"".join(column.to_pylist()), np.uint32).astype(np.uint64).reshape(-1, TREES, DEPTH)
    prefix = np.broadcast_to(np.arange(TREES, dtype=np.uint64), data.shape[:2])
    for level in range(DEPTH):
        prefix = join_hashes(prefix, data[:, :, level])
    found = [prefix]
    for level in range(MORE_DEPTH):  # the values that follow are those of the next trees
        found.append(join_hashes(found[-1], np.roll(data[:, :, level], -1 - level, axis=1)))
    return found


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(_prefixes(batch)[0].ravel().view(np.int64))], ["region"])


def _members(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = [x.ravel() for x in _prefixes(batch)]
            keep = shared.value(levels[0])
            node = np.repeat(batch.column("node").to_numpy(), TREES)[keep]
            yield pa.RecordBatch.from_arrays([pa.array(node), *(pa.array(x[keep].view(np.int64)) for x in levels)],
                                             ["node", "region", *DEEPER])
    return rows


DEEPER = [f"deeper_{i}" for i in range(1, MORE_DEPTH + 1)]


def _shingle_rows(size: int, wanted):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.value(batch.column("node").to_numpy().view(np.uint64))))
            for block in text_blocks(batch.column("text")):
                shingles, bounds = shingle_sets(block, size)
                data, cuts = shingles.tobytes(), (bounds * 8).tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(block.first, len(block)),
                     pa.array([data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())],
                    ["node", "shingles"])
    return rows


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shingle of sets that are not empty; ``body`` tells apart the sets of rows that repeat an id."""
    for batch in batches:
        sets = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("shingles")]
        sizes = np.array([len(x) for x in sets])
        for at in np.split(np.arange(len(sets)), np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_SHINGLES)) + 1):
            shingles, n = np.concatenate([sets[i] for i in at]), sizes[at]
            body = np.bitwise_xor.reduceat(scramble(shingles.view(np.uint64)), np.cumsum(n) - n).view(np.int64)
            columns = (*(batch.column(c).to_numpy()[at] for c in ("node", "component")), body, n)
            yield pa.RecordBatch.from_arrays([*(pa.array(np.repeat(x, n)) for x in columns), pa.array(shingles)],
                                             ["node", "component", "body", "n", "shingle"])


def _confirmed(percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            for i, (left, right) in enumerate(zip(batch.column("left"), batch.column("right"), strict=True)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = np.sort(np.concatenate((a, b)), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                linked[i] = 100 * shared >= percent * (len(a) + len(b) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(linked))
    return rows


def _agreement(a: Column, b: Column) -> Column:
    """Share of equal 32-bit values of two signatures."""
    values = TREES * DEPTH
    at = F.sequence(F.lit(1), F.lit(4 * values - 3), F.lit(4))
    return F.size(F.filter(at, lambda i: F.substring(a, i, F.lit(4)) == F.substring(b, i, F.lit(4)))) / values


def _links(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes that the full shingle sets confirm."""
    known = classes.select("node", "n_shingles", "signature")
    likely = pairs
    for side in "ab":
        likely = likely.join(known.toDF(side, f"n_{side}", f"signature_{side}"), side)
    likely = stored(likely.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
                    .where(_agreement(F.col("signature_a"), F.col("signature_b")) >= LEAST_AGREEMENT)
                    .select("a", "b"), "pairs")
    nodes = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = key_filter(nodes, "node", nodes.count())
    sets = (docs.select(document_key().alias("node"), "text")
            .mapInArrow(_shingle_rows(size, wanted), "node long, shingles binary"))
    both = likely.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    return stored(both.select("a", "b", "left", "right").mapInArrow(_confirmed(percent), "a long, b long").distinct(),
                  "confirmed")


def _first_pairs(members: DataFrame) -> DataFrame:
    """Each class with the smallest one that it meets in any region."""
    leads = members.groupBy("region").agg(F.min("node").alias("lead"))
    return (members.select("region", "node").join(leads, "region").where("lead < node")
            .groupBy("node").agg(F.min("lead").alias("lead")).select(F.col("lead").alias("a"), F.col("node").alias("b")))


def _still_apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members, with their component, of the regions that hold more than one component."""
    rows = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = (rows.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("region"))
    return stored(rows.join(apart, "region"), "apart")


def _neighbours(apart: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that lie side by side in the order of a tree."""
    order = Window.partitionBy("region", "deeper_1").orderBy(*DEEPER[1:], "node")
    return (apart.withColumn("x", F.lag("node").over(order)).withColumn("other", F.lag("component").over(order))
            .where("other != component").select(F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b"))
            .distinct())


def _bridges(apart: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs (a, b) of different components whose sets can be similar enough, by a prefix filter.

    ``place`` is a shingle's position in its set, rarest first. Sets x and y, x not the larger,
    that are similar enough share at least ``percent`` / (100 + ``percent``) of the sum of their
    sizes. The first shingle they share therefore has at least as many behind it in both, which
    bounds its place in x, in y, and in the two together.
    """
    nodes = apart.select("node", "component").distinct()
    wanted = key_filter(nodes, "node", nodes.count())
    sets = (docs.select(document_key().alias("node"), "text")
            .mapInArrow(_shingle_rows(size, wanted), "node long, shingles binary")
            .where("length(shingles) > 0").join(nodes, "node"))
    rows = stored(sets.select("node", "component", "shingles").mapInArrow(
        _single_shingles, "node long, component long, body long, n long, shingle long"), "shingles")
    bridging = (rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                            F.count("*").alias("holders"))
                .where("low != high").select("shingle", "holders"))
    one_set = Window.partitionBy("node", "body")
    first = stored(rows.join(bridging, "shingle")
                   .withColumn("rank", F.dense_rank().over(one_set.orderBy("holders", "shingle")))
                   .withColumn("place", F.col("n") - F.max("rank").over(one_set) + F.col("rank") - 1)
                   .where(f"100 * (n - place) >= {percent} * n")
                   .select("shingle", "node", "component", "n", "place"), "first")
    x = first.where(f"{100 + percent} * (n - place) >= {2 * percent} * n").toDF("shingle", "x", "cx", "nx", "px")
    return (x.join(first.toDF("shingle", "y", "cy", "ny", "py"), "shingle")
            .where(f"cx != cy and nx <= ny and 100 * nx >= {percent} * ny "
                   f"and {100 + percent} * least(nx - px, ny - py) >= {percent} * (nx + ny)")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: doc, body, doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest id reachable over links, ``kept`` marks the
    document with that id. Words are compared in lower case for A-Z. NULL, empty
    and blank texts have no shingles; each is a component of its own. Rows that
    repeat an id count as one document, so they share a component. A NULL id is
    the smallest and comes back as NULL. Other columns of ``docs`` are ignored.
    """
    source = stored(docs.select(document_key().alias("doc"), F.xxhash64("text").alias("body"),
                                F.col("doc_id").cast("long").alias("doc_id"), "text")
                    .mapInArrow(_document_rows(size), "doc long, body long, doc_id long, n_shingles long, "
                                "set_key long, set_check long, signature binary"), "sets")
    same_set = ["set_key", "set_check"]
    leads = source.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc").alias("node"))
    source_of = source.select(*same_set, F.col("doc").alias("node"), "n_shingles", "signature")
    classes = stored(leads.join(source_of, [*same_set, "node"]).dropDuplicates([*same_set, "node"]), "classes")
    regions = stored(classes.select("signature").mapInArrow(_regions, "region long").groupBy("region").count()
                     .where("count > 1").select("region"), "regions")
    shared = key_filter(regions, "region", regions.count())
    members = stored(classes.select("node", "signature").mapInArrow(
        _members(shared), ", ".join(f"{c} long" for c in ["node", "region", *DEEPER])), "members")
    # a number that two classes share ties them together
    links = _links(_first_pairs(members), classes, docs, size, percent)
    links = links.union(_links(_neighbours(_still_apart(members, connected_components(links))), classes, docs, size,
                               percent))
    apart = _still_apart(members, connected_components(links))
    components = connected_components(links.union(_links(_bridges(apart, docs, size, percent), classes, docs, size,
                                                         percent)))
    found = (source.drop("signature").join(leads, same_set, "left").join(components, "node", "left"))
    component = F.least("doc", F.coalesce("component", "node", "doc"))
    return found.select("doc", "body", "doc_id", "n_shingles",
                        F.nullif(component, F.lit(-(1 << 63))).alias("component_id"),
                        (component == F.col("doc")).alias("kept"))


def first_of_each_group(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` that stand for their group, with all their columns."""
    gone = near_duplicate_groups(docs, size, percent).where("not kept").select("doc", "body").distinct()
    return with_results(whole_rows(docs).join(gone, ["doc", "body"], "left_anti"), docs.columns)


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_documents(spark, sf_dir)).drop("doc", "body")
