"""Find words that stand together more often than apart.

The corpus is read into stripes: each prefix of up to three words keys a counter of the words that
came next. Tasks fill stripes from their own texts, and Spark merges them element by element, so a
frequent prefix is spread over all tasks. Everything else is read off the merged stripes: how often a
phrase and its parts occur, and how often its longest extensions do. Prefixes and next words travel as
hashes. Only single words travel by name, and a phrase gets its name from theirs once it is counted.

Most runs of words are rare, and none is more frequent than the shorter runs in it. So a first pass
counts hashes of words and pairs, a second one those of longer runs without a rare pair, and the
stripes leave out what is rare. Which hashes are frequent is one bit table of fixed size, whatever the
corpus: a crowded table lets rare phrases through to be counted, and never changes a result.

Within a text, any of ``.,;:!?`` and line breaks end a piece, and phrases stay within pieces. Words
are what blanks and tabs separate, with A to Z in lower case. A null text is empty, repeated rows
count each time, and a null language is ``und``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.components import stored
from rillet.llm.dealing import deal, unpack
from rillet.llm.hashing import BASE, BYTE_VALUES, mix, place_powers, slices

LEAST_OCCURRENCES = 30
LONGEST = 4
#: The share of a phrase's occurrences, in hundredths, from which a longer phrase stands for it.
SUBSUMED_FROM = 80
#: The frequent hashes are bits of a table of 8 MB, sent about in segments of 1 KB.
TABLE_BITS, SEGMENT_BITS = 26, 13
#: Hashes, elements of stripes and counters of words that a task gathers before it hands them over.
HASHES_HELD, ELEMENTS_HELD, COUNTERS_HELD = 8_000_000, 4_000_000, 400_000
#: Tasks that rank the phrases of one language.
RANKING_BLOCKS = 64

_bytes = np.arange(256)
ENDS_PIECE = np.isin(_bytes, list(b".,;:!?\n\x0b\x0c\r"))
SEPARATES = ENDS_PIECE | np.isin(_bytes, list(b" \t"))
LETTER_VALUES = np.where(SEPARATES, np.uint64(0), BYTE_VALUES)
LOWER = np.where((_bytes >= ord("A")) & (_bytes <= ord("Z")), _bytes + 32, _bytes).astype(np.uint8)


class Words(NamedTuple):
    """The words of a slice of texts in order: where each begins and ends in ``data``, its hash, the
    hash with its language's, the text's row, and whether the next word is in the same piece."""

    data: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    keys: np.ndarray
    rows: np.ndarray
    goes_on: np.ndarray

    def runs(self, table: np.ndarray, known: int,
             longest: int = LONGEST) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length up to ``longest``: the keys of the runs of so many words, and which of
        them lie in one piece and have no rare part; the table knows runs of ``known`` words."""
        keys, whole = self.keys, np.ones(len(self.keys), bool)
        for n in range(1, longest + 1):
            if n <= known:
                whole[whole] = _is_set(table, keys[whole])
            yield n, keys, whole
            if n == longest:
                return
            keys = mix(keys[:-1] * BASE + self.hashes[n:])
            whole = whole[:-1] & whole[1:] & (self.goes_on if n == 1 else True)


def read_words(batch: pa.RecordBatch) -> Iterator[Words]:
    """The words of ``text``, slice by slice; each belongs to its row's ``lang``."""
    languages = batch.column("lang").dictionary_encode()
    names = pa.array([name.encode() + b" " for name in languages.dictionary.to_pylist()], pa.binary())
    salts = np.array([int.from_bytes(name.as_py(), "little") % ((1 << 64) - 59) for name in names], np.uint64)
    salts = mix(salts)[languages.indices.to_numpy()]
    for first, data, starts in slices(batch.column("text")):
        inside = ~SEPARATES[data]
        edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
        # Texts lie end to end, so a word also ends where its text does.
        heads = starts[1:-1]
        joined = heads[(heads > 0) & (heads < len(data))]
        joined = np.unique(joined[inside[joined - 1] & inside[joined]])
        begins = np.sort(np.concatenate([np.flatnonzero(edges == 1), joined]))
        ends = np.sort(np.concatenate([np.flatnonzero(edges == -1), joined]))
        if not len(begins):
            continue
        powers, inverse = place_powers(len(data))
        hashes = mix(np.add.reduceat(LETTER_VALUES[data] * powers, begins) * inverse[begins])
        rows = np.searchsorted(starts, begins, "right") - 1
        breaks = np.concatenate([[0], np.cumsum(ENDS_PIECE[data])])
        goes_on = (breaks[begins[1:]] == breaks[ends[:-1]]) & (rows[1:] == rows[:-1])
        yield Words(LOWER[data], begins, ends, hashes, mix(hashes ^ salts[first + rows]), first + rows, goes_on)


def frequent_hashes(texts: DataFrame, least: int, lengths: range, table: np.ndarray) -> np.ndarray:
    """The table with the runs of ``lengths`` words added that occur ``least`` times in a language.

    Its 2 ^ TABLE_BITS bits are addressed by a key's first bits. It knows all shorter runs.
    """
    shared = texts.sparkSession.sparkContext.broadcast(table)
    # The first half of a key says more than the table holds; runs that share it count together.
    half = lambda keys: (keys >> np.uint64(32)).astype(np.uint32)

    def counted(batches):
        held, n = [], 0
        for words in (words for batch in batches for words in read_words(batch)):
            held += [half(keys[whole]) for length, keys, whole in words.runs(shared.value, lengths[0] - 1, lengths[-1])
                     if length in lengths]
            n += sum(map(len, held[-len(lengths):]))
            if n >= HASHES_HELD:
                yield np.unique(np.concatenate(held), return_counts=True)
                held, n = [], 0
        if held:
            yield np.unique(np.concatenate(held), return_counts=True)

    def segments(batches):
        keys, times = unpack(batches, [np.uint32, np.int64])
        order = np.argsort(keys)
        keys, times = keys[order], times[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
        often = keys[first][np.add.reduceat(times, first) >= least] if len(first) else keys
        places = (often >> np.uint32(32 - TABLE_BITS)).astype(np.int64)
        for segment in np.unique(places >> SEGMENT_BITS):
            bits = np.zeros(1 << SEGMENT_BITS, bool)
            bits[places[places >> SEGMENT_BITS == segment] & ((1 << SEGMENT_BITS) - 1)] = True
            yield pa.RecordBatch.from_pydict({"segment": [segment], "bits": [np.packbits(bits).tobytes()]})

    table = table.reshape(-1, 1 << SEGMENT_BITS - 3).copy()
    found = deal(texts, counted, 2).mapInArrow(segments, "segment long, bits binary").toArrow()
    for segment, bits in zip(found.column("segment").to_pylist(), found.column("bits").to_pylist()):
        table[segment] |= np.frombuffer(bits, np.uint8)
    return table.ravel()


def _is_set(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    places = (keys >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return (table[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).astype(bool)


def fill_stripes(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[dict]:
    """The stripes of the empty prefix, which count single words: one for each language. The empty
    word stands for all rare ones."""
    stripes: dict = defaultdict(lambda: defaultdict(int))
    counters = 0
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for words in read_words(batch):
            often = _is_set(table, words.keys)
            at = np.flatnonzero(often)
            _, first, times = np.unique(words.keys[at], return_index=True, return_counts=True)
            at, text = at[first], words.data.tobytes()
            for a, b, row, n in zip(*(x.tolist() for x in (words.begins[at], words.ends[at], words.rows[at], times))):
                stripe, word = stripes[languages[row], ""], text[a:b].decode("utf-8", "replace")
                counters += word not in stripe
                stripe[word] += n
            rows, times = np.unique(words.rows[~often], return_counts=True)
            for row, rare in zip(rows.tolist(), times.tolist()):
                stripes[languages[row], ""][""] += rare
            if counters >= COUNTERS_HELD:
                yield stripes
                stripes.clear()
                counters = 0
    yield stripes


def _counted_words(texts: DataFrame, table: Broadcast) -> DataFrame:
    """``lang``, ``word`` and ``f`` of all words that aren't rare; the empty word counts the others."""
    def filled(batches):
        for stripes in fill_stripes(batches, table.value):
            for (lang, _), stripe in stripes.items():
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang], pa.string()),
                    "stripe": pa.array([list(stripe.items())], pa.map_(pa.string(), pa.int64()))})

    return (texts.mapInArrow(filled, "lang string, stripe map<string, long>")
            .select("lang", F.explode("stripe").alias("word", "f")).groupBy("lang", "word").agg(F.sum("f").alias("f")))


def _with_keys(words: DataFrame) -> DataFrame:
    """The words with their ``key``, by which stripes know them."""
    def keyed(batches):
        for batch in batches:
            said = pa.RecordBatch.from_pydict({"text": batch.column("word"), "lang": batch.column("lang")})
            keys = np.concatenate([np.zeros(0, np.uint64), *(found.keys for found in read_words(said))])
            yield batch.append_column("key", pa.array(keys.view(np.int64)))

    return words.where("word <> ''").mapInArrow(keyed, "lang string, word string, f long, key long")


def _summed(elements: list[np.ndarray], order: np.ndarray) -> list[np.ndarray]:
    """Neighbours in this order that are the same element as one; their times come last."""
    *same, times = (column[order] for column in elements)
    new = np.ones(len(times), bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in same], 0)
    first = np.flatnonzero(new)
    return [*(column[first] for column in same), np.add.reduceat(times, first) if len(first) else times]


def merged_stripes(texts: DataFrame, least: int, table: Broadcast) -> DataFrame:
    """The elements of all stripes of one to three words that occur ``least`` times: the ``key`` of
    the phrase, those of its ``prefix`` and of the next ``word``, its ``length`` and ``f``."""
    def elements(words):
        for n, keys, whole in words.runs(table.value, LONGEST):
            if n > 1:
                at = np.flatnonzero(whole)
                _, first, times = np.unique(keys[at], return_index=True, return_counts=True)
                at = at[first]
                yield keys[at], prefixes[at], words.keys[at + n - 1], np.full(len(at), n, np.uint8), times
            prefixes = keys

    def filled(batches):
        held, n = [], 0
        for found in (e for batch in batches for words in read_words(batch) for e in elements(words)):
            held.append(found)
            n += len(found[0])
            if n >= ELEMENTS_HELD:
                columns = [np.concatenate(c) for c in zip(*held)]
                yield _summed(columns, np.argsort(columns[0]))
                held, n = [], 0
        if held:
            columns = [np.concatenate(c) for c in zip(*held)]
            yield _summed(columns, np.argsort(columns[0]))

    def merged(batches):
        columns = unpack(batches, [np.uint64, np.uint64, np.uint64, np.uint8, np.int64])
        columns = _summed(columns, np.lexsort(columns[2::-1]))
        often = columns[-1] >= least
        yield pa.RecordBatch.from_pydict({name: pa.array(column[often].astype(np.int64)) for name, column in zip(
            ("key", "prefix", "word", "length", "f"), columns)})

    return deal(texts, filled, 5).mapInArrow(merged, "key long, prefix long, word long, length long, f long")


def frequent_phrases(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``prefix`` (all words but the last), ``phrase`` and ``f`` of all phrases of up to four
    words that occur ``least`` times; and ``lang`` and ``n``, the number of all its words."""
    frequent = np.zeros(1 << TABLE_BITS - 3, np.uint8)
    for lengths in (range(1, 3), range(3, LONGEST + 1)):
        frequent = frequent_hashes(texts, least, lengths, frequent)
    table = texts.sparkSession.sparkContext.broadcast(frequent)
    counted = stored(_counted_words(texts, table), "words")
    words = stored(_with_keys(counted.where(F.col("f") >= least)), "keys")
    stripes = stored(merged_stripes(texts, least, table), "stripes")
    phrases = named = words.select("key", "lang", F.lit("").alias("prefix"), F.col("word").alias("phrase"), "f")
    next_word = words.select(F.col("key").alias("word"), F.col("word").alias("said"))
    for length in range(2, LONGEST + 1):
        begun = named.select(F.col("key").alias("prefix"), "lang", F.col("phrase").alias("begun"))
        named = (stripes.where(F.col("length") == length).join(begun, "prefix").join(next_word, "word")
                 .select("key", "lang", F.col("begun").alias("prefix"), F.concat_ws(" ", "begun", "said").alias("phrase"), "f"))
        phrases = phrases.unionByName(named)
    return stored(phrases.drop("key"), "phrases"), counted.groupBy("lang").agg(F.sum("f").alias("n"))


def score(a: Column, left: Column, right: Column) -> Column:
    """floor(2,000,000 * a / (left + right)), exact for all 64-bit counts."""
    wide = lambda c: c.cast("decimal(20,0)")
    product, sum_ = wide(a) * 2_000_000, wide(left) + wide(right)
    return ((product - product % sum_) / sum_).cast("long")


def collocations(documents: DataFrame, least: int = LEAST_OCCURRENCES) -> DataFrame:
    """All phrases of 2 to 4 words that occur ``least`` times in a language and that no longer phrase
    stands for, scored by how firmly their parts hold together.

    Returns ``lang``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of the two parts at
    its weakest cut), ``n`` (all words of the language) and ``score``, floor(2,000,000 * a / (l + r)).
    """
    texts = documents.select(F.col("text").cast("string"), F.coalesce("lang", F.lit("und")).alias("lang"))
    phrases, sizes = frequent_phrases(texts, least)
    spaces = F.length("phrase") - F.length(F.replace("phrase", F.lit(" ")))
    parts = lambda phrase, words: F.call_function("substring_index", F.col(phrase), F.lit(" "), words)
    # A phrase one word longer, before or after, is at least as frequent as any longer one.
    longer = phrases.where(spaces > 1)
    tail = parts("phrase", -spaces)
    extended = (longer.select("lang", F.col("prefix").alias("phrase"), "f")
                .unionByName(longer.select("lang", tail.alias("phrase"), "f"))
                .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    alone = (phrases.where(spaces > 0).join(extended, ["lang", "phrase"], "left")
             .where(F.coalesce(exact("longer") * 100 < exact("f") * SUBSUMED_FROM, F.lit(True))))
    cuts = alone.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), spaces)).alias("k"))
    cuts = cuts.select("*", parts("phrase", F.col("k")).alias("first"),
                       parts("phrase", F.col("k") - spaces - 1).alias("rest"))
    part = lambda name, f: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    scored = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
              .withColumn("score", score(F.col("a"), F.col("l"), F.col("r"))))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.join(sizes, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def strongest(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` phrases of each language with their ``rank``: by score, then occurrences, both
    largest first, then by phrase."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    block = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_BLOCKS))
    # Each block keeps its own first k, so one task sees no more than k rows of each.
    own = F.row_number().over(Window.partitionBy("lang", "block").orderBy(*order))
    best = found.withColumn("block", block).withColumn("rank", own).where(F.col("rank") <= k)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return best.drop("block").withColumn("rank", rank).where(F.col("rank") <= k)
