"""Exact byte-pair encoding by dynamic programming over prefixes, and its inverse.

Byte-pair encoding merges neighbouring parts in order of rank. Its result has a
property that makes merging unnecessary: every prefix of a piece has exactly one
last token, and two tokens may stand side by side if and only if encoding their
joined bytes gives those two tokens back. So for each prefix, the tokens that
end there are tried, longest first; the first one that is compatible with the last
token of the prefix before it is the one. Following the last tokens back from
the end of the piece gives the ids.

The tokens that end at a position are found with an automaton over the reversed
vocabulary: a chain from the longest match down to its ever shorter suffixes.

Texts are split into pieces with the tokenizer's pattern first. Pieces repeat a
lot, so each task keeps the ids of those it has met.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import read_documents

# The split pattern of byte-level tokenizers: contractions, words, numbers, other signs and white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

REMEMBERED_PIECES = 400_000  # per task process, about 100 MB


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes.

    Printable characters stand for themselves; the others follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixEncoder:
    """Encodes pieces of bytes with the vocabulary and merges of a byte-level tokenizer file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        letters = byte_letters()
        special = {x["content"]: x["id"] for x in parts["added_tokens"]}
        vocabulary = parts["model"]["vocab"]
        size = max([*vocabulary.values(), *special.values()]) + 1
        self.token_bytes: list[bytes] = [b""] * size
        for token, number in vocabulary.items():
            if token not in special:
                self.token_bytes[number] = bytes(letters[c] for c in token)
        for token, number in special.items():
            self.token_bytes[number] = token.encode()
        self.special = special
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

        pairs = [x if isinstance(x, list) else x.split(" ") for x in parts["model"]["merges"]]
        self._rank: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._made_at: dict[int, int] = {}
        for rank, (left, right) in enumerate(pairs):
            pair, made = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self._rank[pair] = rank
            if made not in self._halves:
                self._halves[made], self._made_at[made] = pair, rank

        self._number = {t: n for n, t in enumerate(self.token_bytes) if t and n not in special.values()}
        # only tokens that merging can produce; single bytes always can
        usable = {t for t, n in self._number.items() if len(t) == 1 or n in self._halves}
        self._matches = ahocorasick.Automaton(ahocorasick.STORE_ANY)
        suffixes: dict[bytes, tuple[int, ...]] = {}
        for token in sorted(usable, key=len):
            shorter = next((token[i:] for i in range(1, len(token)) if token[i:] in usable), b"")
            suffixes[token] = (self._number[token], *suffixes.get(shorter, ()))
            self._matches.add_word(token.decode("latin-1"), suffixes[token])
        self._matches.make_automaton()
        self._lengths = [len(t) for t in self.token_bytes]
        self._compatible: dict[tuple[int, int], bool] = {}
        self._ids: dict[str, bytes] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens leaves exactly these two.

        It would not if, undoing the merges of both step by step, some pair at
        the border had been merged before its parts were used up.
        """
        known = self._compatible.get((left, right))
        if known is None:
            known = self._compatible[left, right] = self._stays_apart(left, right)
        return known

    def _stays_apart(self, left: int, right: int) -> bool:
        latest = 1 << 60  # merges at the border count only if they come before this rank
        halves, made_at = self._halves, self._made_at
        while True:
            rank = self._rank.get((left, right))
            if rank is not None and rank < latest:
                return False
            left_rank, right_rank = made_at.get(left, -1), made_at.get(right, -1)
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                latest, left = left_rank, halves[left][1]
            else:
                # of merges of one rank the one further left happens first, so an equal rank counts too
                latest, right = right_rank + 1, halves[right][0]

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self._number.get(piece)
        if whole is not None and (len(piece) == 1 or whole in self._halves):
            return [whole]
        last: list[int] = [-1] * (len(piece) + 1)
        for end, tokens in self._endings(piece):
            for token in tokens:
                before = last[end - self._lengths[token]]
                if end == self._lengths[token] or self.compatible(before, token):
                    last[end] = token
                    break
        ids, at = [], len(piece)
        while at:
            ids.append(last[at])
            at -= self._lengths[last[at]]
        return ids[::-1]

    def _endings(self, piece: bytes) -> Iterator[tuple[int, tuple[int, ...]]]:
        """For each position the tokens that end there, longest first."""
        done = 0
        for end, tokens in self._matches.iter(piece.decode("latin-1")):
            if end + 1 != done:  # the longest match of a position comes first
                done = end + 1
                yield done, tokens

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        parts = self._special_split.split(text) if self._special_split else [text]
        return b"".join(self._special_id(p) if i % 2 else self._plain(p) for i, p in enumerate(parts) if p)

    def _special_id(self, part: str) -> bytes:
        return self.special[part].to_bytes(4, "little")

    def _plain(self, text: str) -> bytes:
        pieces = SPLIT.findall(text)
        known = self._ids
        found = list(map(known.get, pieces))
        if None in found:
            if len(known) > REMEMBERED_PIECES:
                known.clear()
                self._compatible.clear()
            for i, ids in enumerate(found):
                if ids is None:
                    piece = pieces[i]
                    ids = known.get(piece)
                    if ids is None:
                        ids = known[piece] = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
                    found[i] = ids
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


_encoders: dict[str, PrefixEncoder] = {}


def encoder_for(definition: str) -> PrefixEncoder:
    """One encoder per process and tokenizer, with the pieces it has met."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = PrefixEncoder(definition)
    return _encoders[key]


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _with_encoder(definition, rows: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                yield rows(encoder, batch.slice(at, 500))
    return run


def _encode_rows(encoder: PrefixEncoder, batch: pa.RecordBatch) -> pa.RecordBatch:
    ids = [encoder.encode(x) if x else b"" for x in batch.column("text").to_pylist()]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])


def _decode_rows(encoder: PrefixEncoder, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = [encoder.decode(x) if x else "" for x in batch.column("ids").to_pylist()]
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """One row per row of ``docs``: doc_id and ids (binary, little-endian unsigned 32-bit).

    NULL and empty texts have no ids. Special tokens written out in a text are
    encoded as such. Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _with_encoder(shared, _encode_rows), "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text of the ids as ``decoded``; no ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)
    return encoded.select("doc_id", "ids").mapInArrow(
        _with_encoder(shared, _decode_rows), "doc_id long, ids binary, decoded string")


def encoding_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Number and digest of each document's ids, and the digest of the text decoded from them."""
    return decode_documents(encode_documents(docs, definition), definition).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encoding_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary and decode it again."""
    return encoding_digests(read_documents(spark, sf_dir), tokenizer_definition("byte_bpe_50k.json"))
