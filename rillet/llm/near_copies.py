"""Near duplicates: documents whose sets of five-word shingles are at least 80% alike.

The join is exact. Shingles have one order, by hash, in which the corpus's common ones come last.
Two sets that are 80% alike share a shingle among the first fifth of each, so only those meet:

- Sets that meet in a rare shingle are few and become candidate pairs. Bitmaps of their hashed
  shingles tell which of them can be links.
- Sets that are made of common shingles, such as a text copied with small changes thousands of
  times, are only kept together.

What hangs together in either way is gathered in tiles. A tile holds sets of neighbouring sizes and
is compared with the tiles whose sizes allow a link, each pair of tiles in a task of its own. So a
set travels once for a tile, not once for every set that it may be linked with.

The bits that one bitmap has and the other lacks bound the overlap from above; only pairs that pass
are intersected as sorted arrays. Equal sets count as one throughout, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.components import stored, connected_components
from rillet.llm.dealing import deal, unpack
from rillet.llm.hashing import mix, shingle_sets

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: A shingle is common if it is in more than this share of the documents, and in at least ten.
#: So the common shingles, which every task gets, number at most 20,000 times the mean set size.
COMMON_SHARE, COMMON_LEAST = 1 / 20_000, 10
#: A bitmap has at least as many bits as its set has shingles, within these bounds.
LEAST_BITS, MOST_BITS = 1 << 10, 1 << 14
TILE_SETS = 2_000
#: Keys of up to this many sets are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def _key(shingles: np.ndarray) -> np.int64:
    """One number for a set; equal sets have equal keys."""
    return np.add.reduce(mix(shingles ^ np.uint64(len(shingles)))).astype(np.int64)


def _prefix_length(n: int) -> int:
    """How many shingles of a set of ``n`` must be looked at to meet every set 80% alike."""
    return n - (n * MIN_PERCENT + 99) // 100 + 1


def _is_common(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    if not len(common):
        return np.zeros(len(shingles), bool)
    low = shingles.astype(np.uint32)
    return common[np.minimum(np.searchsorted(common, low), len(common) - 1)] == low


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        yield from shingle_sets(batch.column("text"), SHINGLE_WORDS)


def common_shingles(texts: DataFrame) -> np.ndarray:
    """The last 32 bits of the hashes of common shingles, sorted; counted over all texts."""
    least = max(COMMON_LEAST, int(texts.count() * COMMON_SHARE))

    def hashes(batches):
        return ((shingles.astype(np.uint32),) for shingles in _sets(batches))

    def count(batches):
        found = np.sort(unpack(batches, [np.uint32])[0])
        starts = np.flatnonzero(np.concatenate([found[:1] == found[:1], found[1:] != found[:-1]]))
        often = np.diff(np.append(starts, len(found))) > least
        yield pa.RecordBatch.from_pydict({"low": pa.array(found[starts[often]].astype(np.int64))})

    found = stored(deal(texts, hashes, 1).mapInArrow(count, "low long"), "common").toArrow()
    return np.sort(found.column("low").to_numpy().astype(np.uint32))


def _meetings(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """Keys ``a``, ``b`` of sets that meet in a shingle, and whether it is a ``common`` one.

    Sets that meet in a rare shingle are paired with each other if their sizes allow a link;
    those that meet in a common one only with the next, which keeps them together.
    """
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def prefixes(batches):
        for shingles in _sets(batches):
            if len(shingles):
                last = _is_common(shingles, shared.value)
                ordered = np.concatenate([shingles[~last], shingles[last]])
                first = ordered[:_prefix_length(len(shingles))]
                yield (first, np.full(len(first), _key(shingles)),
                       np.full(len(first), len(shingles), np.int32))

    def meet(batches):
        shingles, keys, sizes = unpack(batches, [np.uint64, np.int64, np.int32])
        order = np.lexsort((keys, shingles))
        shingles, keys, sizes = shingles[order], keys[order], sizes[order].astype(np.int64)
        fresh = np.r_[True, (shingles[1:] != shingles[:-1]) | (keys[1:] != keys[:-1])][:len(keys)]
        shingles, keys, sizes = shingles[fresh], keys[fresh], sizes[fresh]
        is_common = _is_common(shingles, shared.value)
        at, step = np.arange(len(keys)), 1
        while len(at := at[at + step < len(keys)]):
            at = at[shingles[at] == shingles[at + step]]
            if step == 2:
                at = at[~is_common[at]]
            a, b = sizes[at], sizes[at + step]
            fits = is_common[at] | (np.minimum(a, b) * 100 >= np.maximum(a, b) * MIN_PERCENT)
            pair = at[fits]
            yield pa.RecordBatch.from_pydict({
                "a": pa.array(np.minimum(keys[pair], keys[pair + step])),
                "b": pa.array(np.maximum(keys[pair], keys[pair + step])),
                "common": pa.array(is_common[pair])})
            step += 1

    return deal(texts, prefixes, 3).mapInArrow(meet, "a long, b long, common boolean").distinct()


def _width(n: int) -> int:
    """The bits in the bitmap of a set of ``n``: a power of two, so that a wide one folds onto a narrow one."""
    return min(max(1 << (int(n) - 1).bit_length(), LEAST_BITS), MOST_BITS)


def _bitmap(shingles: np.ndarray, width: int) -> np.ndarray:
    bits = np.zeros(width, np.uint8)
    bits[(shingles >> np.uint64(20)) % np.uint64(width)] = 1
    return np.packbits(bits).view(np.uint64)


def _most_shared(size: np.ndarray, bits: np.ndarray, other_bits: np.ndarray) -> np.ndarray:
    """No more shingles than this can be in both sets: each bit the other lacks is one missing."""
    return size - np.bitwise_count(bits & ~other_bits).sum(axis=-1, dtype=np.int64)


def _linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets are at least 80% alike."""
    at = np.searchsorted(b, a)
    both = int((b[np.minimum(at, len(b) - 1)] == a).sum())
    return 100 * both >= MIN_PERCENT * (len(a) + len(b) - both)


def _enough(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least overlap that links sets of these sizes."""
    return -(-MIN_PERCENT * (a + b) // (100 + MIN_PERCENT))


def _involved_sets(texts: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """``key`` and the given columns of the sets with the given keys: the size ``n``, the bitmap
    ``bits`` and the sorted ``shingles``."""
    made = {"n": ("long", pa.int64(), len), "bits": ("binary", pa.binary(), lambda s: _bitmap(s, _width(len(s))).tobytes()),
            "shingles": ("binary", pa.binary(), lambda s: s.tobytes())}

    def run(batches):
        for batch in batches:
            sets = [s for s in shingle_sets(batch.column("text"), SHINGLE_WORDS) if len(s)]
            for i in range(0, len(sets), 500):
                part = sets[i:i + 500]
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array([_key(s) for s in part], pa.int64()),
                    **{c: pa.array([made[c][2](s) for s in part], made[c][1]) for c in columns}})

    if keys.count() <= BROADCAST_ROWS:
        keys = F.broadcast(keys)
    sets = texts.mapInArrow(run, ", ".join(["key long", *(f"{c} {made[c][0]}" for c in columns)]))
    return sets.join(keys, "key", "left_semi").dropDuplicates(["key"])


def _possible_pairs(pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The candidate pairs whose bitmaps allow enough overlap for a link."""
    def bounded(batches):
        for x in batches:
            n = np.stack([x.column(f"n_{s}").to_numpy() for s in "ab"])
            widths = np.stack([pc.binary_length(x.column(f"bits_{s}")).to_numpy() for s in "ab"])
            possible = np.zeros(x.num_rows, bool)
            for width in np.unique(widths, axis=1).T:
                rows = np.flatnonzero((widths == width[:, None]).all(axis=0))
                bits = [np.bitwise_or.reduce(np.frombuffer(
                    b"".join(x.column(f"bits_{s}").take(pa.array(rows)).to_pylist()), np.uint64)
                    .reshape(len(rows), -1, width.min() // 8), axis=1) for s in "ab"]
                most = np.minimum(_most_shared(n[0, rows], *bits), _most_shared(n[1, rows], *bits[::-1]))
                possible[rows] = most >= _enough(*n[:, rows])
            yield x.select(["a", "b"]).filter(pa.array(possible))

    for side in "ab":
        pairs = pairs.join(bitmaps.select(F.col("key").alias(side), F.col("n").alias(f"n_{side}"),
                                          F.col("bits").alias(f"bits_{side}")), side)
    return pairs.mapInArrow(bounded, "a long, b long")


def _tile_links(tile: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the sets of one tile, or of two, as far as they are connected."""
    tile = tile.sort_values(["n", "key"], ascending=False)
    keys, n, own = tile["key"].to_numpy(), tile["n"].to_numpy(), tile["block"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"]]
    bits = np.stack([_bitmap(s, _width(n[0])) for s in sets])
    crossing = tile["first"].iat[0] != tile["second"].iat[0]
    group, links = np.arange(len(tile)), []
    for i in range(len(tile)):
        rest = slice(i + 1, len(tile))
        able = (n[rest] * 100 >= n[i] * MIN_PERCENT) & (group[rest] != group[i])
        if crossing:
            able &= own[rest] != own[i]
        j = np.flatnonzero(able) + i + 1
        most = np.minimum(_most_shared(n[i], bits[i], bits[j]), _most_shared(n[j], bits[j], bits[i]))
        for k in j[most >= _enough(n[i], n[j])]:
            if group[k] != group[i] and _linked(sets[i], sets[k]):
                links.append((keys[i], keys[k]))
                group[group == group[k]] = group[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _links(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that connect the sets of each group, found tile by tile."""
    by_size = Window.partitionBy("component").orderBy("n", "key")
    placed = (sets.select("key", "n").join(groups.withColumnRenamed("node", "key"), "key")
              .withColumn("block", F.floor((F.row_number().over(by_size) - 1) / TILE_SETS)))
    tiles = placed.groupBy("component", "block").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    first = tiles.select("component", F.col("block").alias("first"), F.col("most").alias("most_first"))
    second = tiles.select("component", F.col("block").alias("second"), F.col("least").alias("least_second"))
    meeting = (first.join(second, "component")
               .where((F.col("first") <= F.col("second"))
                      & (F.col("most_first") * 100 >= F.col("least_second") * MIN_PERCENT))
               .select("component", "first", "second", F.explode(F.array_distinct(
                   F.array("first", "second"))).alias("block")))
    return (placed.join(meeting, ["component", "block"]).drop("n").join(sets, "key")
            .groupBy("component", "first", "second")
            .applyInPandas(_tile_links, "a long, b long"))


def near_copy_groups(documents: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own included.
    A text of one to four words has one shingle, all of it. Null, empty and blank texts have none
    and are linked with nothing. Documents without an id have a component only through others.
    Repeated rows are copies of each other. An empty table gives an empty result.
    """
    texts = documents.select("text")
    met = stored(_meetings(texts, common_shingles(texts)), "meetings")
    pairs = met.where("not common").select("a", "b").distinct()
    paired = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    # Bitmaps are small; the sets themselves are fetched only where those leave a link possible.
    possible = _possible_pairs(pairs, _involved_sets(texts, paired, "n", "bits"))
    together = met.where("common").select("a", "b").unionByName(possible)
    groups = stored(connected_components(together), "groups")
    sets = stored(_involved_sets(texts, groups.select(F.col("node").alias("key")), "n", "shingles"), "sets")
    linked = connected_components(_links(groups, sets)).withColumnRenamed("node", "key")

    def sized(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), SHINGLE_WORDS))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "key": pa.array([_key(s) if len(s) else None for s in sets], pa.int64())})

    rows = (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(sized, "doc_id long, n_shingles long, key long")
            .join(linked, "key", "left")
            .withColumn("component", F.coalesce("component", "key")))
    rows = stored(rows, "rows")
    smallest = (rows.where("component is not null").groupBy("component")
                .agg(F.min("doc_id").alias("component_id")))
    return rows.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(documents: DataFrame) -> DataFrame:
    """The documents with one of each group of near copies, all their columns kept.

    The one with the smallest ``doc_id`` stays. Documents without an id stay, and so do all rows
    that share the id that stays.
    """
    dropped = (near_copy_groups(documents).where("doc_id <> component_id")
               .select("doc_id").distinct())
    return (documents.join(dropped, "doc_id", "left_anti")
            .select(*[F.col(f"`{c}`") for c in documents.columns]))
