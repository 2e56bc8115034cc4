"""Group spelling variants: words that differ from a far more frequent word by one character.

The vocabulary is indexed as one string with a delimiter around every word, by an FM-index
in each direction. A search narrows an interval of suffix ranks with each character it
matches. If two words differ by one inserted, deleted or replaced character, one half of
a word is unchanged. So each half is matched exactly from its end of the word, and the
search then extends across the other half, where at every character it also follows the
one error that is allowed. What is left at the far delimiter are whole words.

The index is dealt out by halves: a word is sent to the shards of the halves under which
it can be found, and searched for in the shards of its own halves. A half that many words
share is divided into pieces, each of which is searched for all of them. Every shard holds
a bounded number of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.llm.suffix_ranks import prefix_ranks, suffix_array

LETTERS = r"[A-Za-zÀ-ÿ]+"
SHARD_WORDS = 1 << 14
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

DELIMITER, END = 0, 1  # symbols below those of the characters


def vocabulary(docs: DataFrame, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): runs of Latin letters of all texts, in lower case for A-Z, that are long and frequent enough."""
    return (docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n"))
            .groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
            .where((F.length("word") >= min_chars) & (F.col("n") >= min_count)))


class SuffixIndex:
    """FM-index over delimited words, given as rows of symbols that are filled up with ``END``."""

    def __init__(self, words: np.ndarray, symbols: int):
        used = words != END
        sizes = used.sum(axis=1)
        self._starts = np.concatenate((np.zeros(1, np.int64), np.cumsum(sizes + 1)))  # of the delimiters
        text = np.full(self._starts[-1] + 2, DELIMITER)
        text[np.arange(sizes.sum()) + np.repeat(np.arange(1, len(words) + 1), sizes)] = words[used]
        text[-1] = END
        self._suffixes = suffix_array(prefix_ranks(text))
        self.before = text[self._suffixes - 1]  # the symbol in front of each suffix, by suffix rank
        self.symbols, self.size = symbols, len(text)
        self._places = np.sort(self.before * (self.size + 1) + np.arange(self.size))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank intervals of the suffixes that begin one symbol earlier, with ``symbol``."""
        base = symbol * (self.size + 1)
        return np.searchsorted(self._places, base + low), np.searchsorted(self._places, base + high)

    def next_symbols(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Interval number and symbol for every character that occurs in front of an interval's suffixes."""
        width = np.minimum(high - low, self.symbols)
        interval = np.repeat(np.arange(len(low)), width)
        offset = np.arange(len(interval)) - np.repeat(np.cumsum(width) - width, width)
        narrow = (high - low <= self.symbols)[interval]
        symbol = np.where(narrow, self.before[np.where(narrow, low[interval] + offset, 0)], offset)
        both = np.unique(interval * self.symbols + symbol)
        interval, symbol = both // self.symbols, both % self.symbols
        return interval[symbol > END], symbol[symbol > END]

    def words_at(self, ranks: np.ndarray) -> np.ndarray:
        """The word that follows the delimiter at each suffix rank."""
        return np.searchsorted(self._starts, self._suffixes[ranks])


def one_error_matches(index: SuffixIndex, words: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``words``, indexed word) with one error in front of the last ``exact`` symbols."""
    sizes = (words != END).sum(axis=1)
    column = np.arange(words.shape[1] + 2)
    back = sizes[:, None] - column[None, :]  # symbols from the word's end to its start, then the delimiter
    path = np.where(back >= 0, words[np.arange(len(words))[:, None], np.clip(back, 1, None) - 1], DELIMITER)
    path[back == 0] = DELIMITER
    query = np.arange(len(words))
    low, high = index.extend(np.full(len(words), DELIMITER), np.zeros(len(words), np.int64),
                             np.full(len(words), index.size))
    changed = []  # (query, next column, low, high) after the one error
    for at in range(int(sizes.max(initial=0)) + 1):
        free = at >= exact[query]
        inside = at < sizes[query]
        changed.append((query[free & inside], np.full((free & inside).sum(), at + 1), low[free & inside],
                        high[free & inside]))  # a character is missing in the indexed word
        some = np.flatnonzero(free)
        which, symbol = index.next_symbols(low[some], high[some])
        which = some[which]
        new_low, new_high = index.extend(symbol, low[which], high[which])
        changed.append((query[which], np.full(len(which), at), new_low, new_high))  # it has one more
        other = inside[which] & (symbol != path[query[which], at])
        changed.append((query[which][other], np.full(other.sum(), at + 1), new_low[other], new_high[other]))
        low, high = index.extend(path[query, at], low, high)
        going = (low < high) & inside
        query, low, high = query[going], low[going], high[going]
    query, at, low, high = map(np.concatenate, zip(*changed, strict=True))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    while len(query):
        low, high = index.extend(path[query, at], low, high)
        alive = low < high
        done = alive & (at == sizes[query])
        found.append((query[done], index.words_at(low[done])))
        alive &= ~done
        query, at, low, high = query[alive], at[alive] + 1, low[alive], high[alive]
    query, word = map(np.concatenate, zip(*found, strict=True))
    pairs = np.unique(query * len(index.before) + word)
    return pairs // len(index.before), pairs % len(index.before)


def _symbol_rows(words: pa.Array, alphabet: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of symbols, filled up with ``END``, and the code points the symbols stand for."""
    sizes = pc.utf8_length(words).to_numpy()
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    alphabet = np.unique(points) if alphabet is None else alphabet
    row = np.repeat(np.arange(len(words)), sizes)
    out = np.full((len(words), int(sizes.max(initial=0))), END)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.searchsorted(alphabet, points) + 2
    return out, alphabet


def _reversed_rows(words: np.ndarray) -> np.ndarray:
    sizes = (words != END).sum(axis=1)
    at = sizes[:, None] - 1 - np.arange(words.shape[1])[None, :]
    return np.where(at >= 0, words[np.arange(len(words))[:, None], np.maximum(at, 0)], END)


def _near_words(table: pa.Table) -> pa.Table:
    """Near words within one shard; its rows hold words to index and words to search for."""
    table = table.combine_chunks()
    forwards = table["from_start"][0].as_py()
    words, _ = _symbol_rows(table["word"].chunk(0))
    words = _reversed_rows(words) if forwards else words
    searched = table["searched"].to_numpy()
    # a word is sent once for each half it can be found under
    indexed = np.flatnonzero(~searched)
    indexed = indexed[np.unique(pc.dictionary_encode(table["word"].chunk(0)).indices.to_numpy()[indexed],
                                return_index=True)[1]]
    asked = np.flatnonzero(searched)
    if not len(asked) or not len(indexed):
        return pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()),
                         "near_n": pa.array([], pa.int64())})
    index = SuffixIndex(words[indexed], int(words.max()) + 1)
    sizes = (words[asked] != END).sum(axis=1)
    query, near = one_error_matches(index, words[asked], sizes // 2 if forwards else sizes - sizes // 2)
    return pa.table({"word": table["word"].take(pa.array(asked[query])), "near": table["word"].take(pa.array(indexed[near])),
                     "near_n": table["n"].take(pa.array(indexed[near]))})


def near_words(words: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(word, near, near_n): all pairs of distinct words that differ by one character, in both directions."""
    size = F.length("word")
    halves = []
    for searched, other in ((True, 0), (False, -1), (False, 0), (False, 1)):
        first = F.floor((size + other) / 2).cast("int")  # the first half of a word of that size, here and below
        for from_start in (True, False):
            half = (F.substring("word", F.lit(1), first) if from_start
                    else F.substring("word", size + 1 - (size + other - first), size))
            halves.append(F.struct(F.lit(from_start).alias("from_start"), half.alias("half"),
                                   F.floor(F.log2(size + other)).alias("scale"), F.lit(searched).alias("searched")))
    sent = words.select("word", "n", F.explode(F.array_distinct(F.array(*halves))).alias("to")).select("word", "n", "to.*")
    key = ["from_start", "half", "scale"]
    crowded = (sent.where("not searched").groupBy(*key).agg(F.count("*").alias("words"))
               .where(F.col("words") > shard_words)
               .select(*key, F.ceil(F.col("words") / shard_words).cast("long").alias("pieces")))
    pieces = F.coalesce("pieces", F.lit(1).cast("long"))
    one = F.pmod(F.xxhash64("word"), pieces)
    sent = sent.join(crowded, key, "left").withColumn(
        "piece", F.explode(F.when(F.col("searched"), F.sequence(F.lit(0).cast("long"), pieces - 1)).otherwise(F.array(one))))
    # words of similar length share a shard, and the longer they are the fewer
    shards = F.lit(2 * words.count() // shard_words + 1) * F.expr("shiftleft(1L, int(greatest(scale - 4, 0)))")
    return (sent.groupBy("from_start", "scale", F.pmod(F.xxhash64("half", "piece"), shards).alias("shard"))
            .applyInArrow(_near_words, "word string, near string, near_n long").distinct())


def spelling_variants(words: DataFrame, ratio: int = 2, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Each word with the form it is probably a variant of, from (word, n) with distinct words.

    ``form`` is the most frequent word that differs by one character (ties: the smallest in
    code-point order), if it is at least ``ratio`` times as frequent; ``form_n`` its count.
    ``root`` is reached by following forms to the last. ``n_near`` counts all words that
    differ by one character. NULL words are left out; an empty table gives an empty result.
    """
    words = stored(words.where("word is not null").select("word", "n"), "vocabulary")
    best = near_words(words, shard_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    often = -F.col("best.less") >= ratio * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, -F.col("best.less")).alias("form_n")), "variants")
    return (found.join(_roots(found.where("form is not null").select("word", "form")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form reached from each word; every pass doubles the steps taken, and counts grow along the way."""
    steps = forms.toDF("word", "root")
    while True:
        further = steps.toDF("root", "next")
        steps = stored(steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            return steps.drop("moved")
        steps = steps.drop("moved")


def spelling_variant_report(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of all documents; NULL and empty texts have none."""
    return spelling_variants(vocabulary(docs))
