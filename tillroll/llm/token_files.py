"""Token files: concatenated ids with Elias-Fano encoded document boundaries.

A token file set is a Parquet folder with one row per *block* of consecutive
documents in ascending id order. A block holds

* ``ids``: the documents' token ids, little-endian unsigned 32-bit, end to end;
* ``low``, ``high``, ``low_bits``: where each document ends, in Elias-Fano form;
* ``doc_ids``, ``documents``, ``tokens``: whose documents they are, and how many;
* ``part`` and ``block``: its place in the order of all blocks.

Elias-Fano splits each of n ascending numbers below u into its lower log2(u / n)
bits, stored as they are, and the rest, stored as the distance to the one
before in unary. That takes about 2 + log2(u / n) bits for a boundary instead of
64, and still finds any one of them without reading the others' low bits.

Parquet gives the blocks what plain files on many executors lack: a task that
fails or runs twice leaves no partial file behind.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.bpe import byte_letters, tokenizer_definition
from tillroll.llm.storage import read_documents
from tillroll.session import work_dir

BLOCK_TOKENS = 1 << 20
ROW_GROUP_BYTES = 32 << 20  # what a writing or reading task holds at a time
REMEMBERED_WORDS = 400_000  # per task process, with their parts about 130 MB
LAST_LATIN = "\u024f"
BLOCK_SCHEMA = ("part int, block int, documents long, tokens long, doc_ids array<long>, low_bits int, low binary, "
                "high binary, ids binary")


class EliasFano:
    """An ascending sequence of numbers in near-minimal space."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        # where each unary one stands answers select() directly
        self._ones = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8), bitorder="little"))

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        limit = int(values[-1]) if len(values) else 0
        low_bits = max(0, (limit // max(1, len(values))).bit_length() - 1)
        bits = ((values[:, None] >> np.arange(low_bits)) & 1).astype(np.uint8)
        high = np.zeros((limit >> low_bits) + len(values) + 1, np.uint8)
        high[(values >> low_bits) + np.arange(len(values))] = 1
        return cls(len(values), low_bits, np.packbits(bits.ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes())

    def select(self, at: np.ndarray) -> np.ndarray:
        """The numbers at the given positions."""
        at = np.asarray(at, np.int64)
        bit = at[..., None] * self.low_bits + np.arange(self.low_bits)
        low = (np.frombuffer(self.low, np.uint8)[bit >> 3] >> (bit & 7)) & 1 if self.low_bits else bit
        return ((self._ones[at] - at) << self.low_bits) + (low.astype(np.int64) << np.arange(self.low_bits)).sum(-1)


def latin_splitter(parts: dict) -> Callable[[str], list[str]] | None:
    """How a byte-level tokenizer cuts a word of Latin signs, if lower-casing and one pattern say it all.

    Latin signs up to U+024F are composed already, so normal form C leaves them as they are.
    """
    normal = (parts.get("normalizer") or {}).get("normalizers", [])
    cuts = (parts.get("pre_tokenizer") or {}).get("pretokenizers", [])
    simple = all(x["type"] in ("NFC", "Lowercase") or x == {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
                 for x in normal)
    if not simple or [x["type"] for x in cuts] != ["Split", "ByteLevel"]:
        return None
    split, letters = cuts
    if (split["behavior"], split["invert"]) != ("Removed", True) or letters["add_prefix_space"] or letters["use_regex"]:
        return None
    find = regex.compile(split["pattern"]["Regex"]).findall
    return (lambda word: find(word.lower())) if any(x["type"] == "Lowercase" for x in normal) else find


class WordIds:
    """Encodes texts with a tokenizer that never looks across ASCII white space, remembering words.

    Most of the library's time for a new word goes into normal forms and splitting. Latin words
    need little of either, so their parts go straight to its merge model.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        parts = json.loads(definition)
        self._split = latin_splitter(parts)
        self._added = [x["content"] for x in parts["added_tokens"]]
        self._letters = {byte: letter for letter, byte in byte_letters().items()}
        probe = ["the", "old", "House", "1"]
        for space in (" ", "\n", "\t"):
            apart = [i for word in probe for i in self._ids(word)]
            if self._ids(space.join(probe)) != apart or self._ids(space + probe[0]) != self._ids(probe[0]):
                raise ValueError("this tokenizer has tokens for white space; it can't be used word by word")
        self._known: dict[bytes, bytes] = {}
        self._known_parts: dict[str, bytes] = {}

    def __call__(self, texts: list[str | None], end: bytes) -> list[bytes]:
        words = [(x or "").encode().split() for x in texts]
        known = self._known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
            self._known_parts.clear()
        others = []
        unknown = list(set().union(*words).difference(known))
        text = b" ".join(unknown).decode()
        added, part = [x for x in self._added if x in text], self._part
        for new, word in zip(unknown, text.split(" ") if unknown else [], strict=True):
            if (self._split and (word.isascii() or max(word) <= LAST_LATIN) and word.isprintable()
                    and not (added and any(x in word for x in added))):
                parts = self._split(word)
                known[new] = part(parts[0]) if len(parts) == 1 else b"".join(map(part, parts))
            else:
                others.append(word)
        for word, found in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            known[word.encode()] = array("I", found.ids).tobytes()
        return [b"".join(map(known.__getitem__, text)) + end for text in words]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _part(self, part: str) -> bytes:
        ids = self._known_parts.get(part)
        if ids is None:
            # printable ASCII signs stand for themselves
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(self._letters)
            ids = self._known_parts[part] = array("I", [x.id for x in self._model.tokenize(letters)]).tobytes()
        return ids


_encoders: dict[str, WordIds] = {}


def _encoder(definition: str) -> WordIds:
    """One encoder per process and tokenizer, so that tasks share the words they have met."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = WordIds(definition)
    return _encoders[key]


def _blocks(definition, end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(definition.value), end_id.to_bytes(4, "little")
        number, part = 0, 0
        doc_ids: list = []
        ids: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            ends = EliasFano.of(np.cumsum([len(x) // 4 for x in ids]))
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": number, "documents": len(ids), "tokens": size, "doc_ids": doc_ids,
                "low_bits": ends.low_bits, "low": ends.low, "high": ends.high, "ids": b"".join(ids),
            }], schema=pa.schema([("part", pa.int32()), ("block", pa.int32()), ("documents", pa.int64()),
                                  ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("low_bits", pa.int32()),
                                  ("low", pa.binary()), ("high", pa.binary()), ("ids", pa.binary())]))

        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                rows = batch.slice(at, 250)
                part = rows.column("part")[0].as_py()
                doc_ids += rows.column("doc_id").to_pylist()
                new = encode(rows.column("text").to_pylist(), end)
                ids += new
                size += sum(map(len, new)) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    number, doc_ids, ids, size = number + 1, [], [], 0
        if ids:
            yield block()
    return rows


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode every text, end it with ``end_id`` and write the ids in ascending doc_id order.

    NULL and empty texts hold the end id alone; NULL ids come first; rows with
    equal ids are ordered by their text. Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .select(F.spark_partition_id().alias("part"), "doc_id", "text")
     .mapInArrow(_blocks(shared, end_id), BLOCK_SCHEMA)
     .write.option("compression", "zstd").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _encoders.clear()  # a process that encoded before needs the memory of its words for the blocks
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            ends = EliasFano(row["documents"], row["low_bits"], row["low"], row["high"]).select(np.arange(row["documents"]))
            starts = np.concatenate(([0], ends[:-1]))
            data = memoryview(row["ids"])
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"]), pa.array(ends - starts),
                pa.array([data[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a token file set: doc_id, start (ids of all documents before it), n_tokens, ids."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.select("part", "block", "tokens")
    # one row per part, then one window per part: no task sees all blocks
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("total")).withColumn(
        "parts_before", F.coalesce(F.sum("total").over(
            Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("total")
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.withColumn("own", F.coalesce(F.sum("tokens").over(within), F.lit(0))).join(parts, "part").select(
        "part", "block", (F.col("own") + F.col("parts_before")).alias("before"))
    # one small row for a million tokens; the blocks themselves stay where they are
    return blocks.join(F.broadcast(before), ["part", "block"]).select(
        "documents", "doc_ids", "low_bits", "low", "high", "ids", "before").mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids binary")


def token_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as a token file set, read it back and describe each document in it."""
    path = f"{work_dir(spark, 'llm')}/tokens"
    write_token_files(read_documents(spark, sf_dir), path, tokenizer_definition("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
