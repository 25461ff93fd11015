"""Score texts with a language model and with the words' own frequencies.

The model reads subword ids of a public tokenizer. A causal self-attention layer, in numpy, looks
back on the ids before a place and predicts the next one in two factors: the group it belongs to, and
which of the group's ids it is. How the corpus went on after the same beginning of a word sharpens
this prediction, which stands alone after beginnings that training did not see. A text's score is the
sum over its ids and one end mark.

Texts are split into subwords once, and stored so. Long ones are cut into windows that overlap by
half. Each place is scored once, in the window that gives it the most context, and windows of many
texts go through the attention together.

All training documents count towards the ids' frequencies and topics, which group them, the
beginnings of words and the words' frequencies. The topics and the attention layer begin on a bounded
sample. Every partition trains the layer further on all its documents, and the results are averaged,
so what is learned from grows with the corpus and none of it passes through one machine.
"""

from __future__ import annotations

import base64
import os
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.components import stored
from rillet.llm.dealing import deal, unpack
from rillet.llm.hashing import BASE, hash_words, mix, slices, word_places

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the tokenizer splits texts before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Each place looks back on the 49 to 96 ids before it, in windows that overlap by half.
WINDOW, STEP, WIDTH = 96, 48, 16
SCALE, TINY = np.float32(WIDTH ** -0.5), np.float32(1e-30)
N_TOPICS = 3
#: Groups of ids that begin words, and with those of ids that continue them.
CONTINUED, N_GROUPS = 64, 128
#: Documents that give the topics a first direction, which all documents then turn.
TOPIC_ROWS = 1_000
#: So many of these begin the training of the layer, which every partition then goes on with.
FIRST_ROWS = 250
FIRST_EPOCHS, BATCH, FIRST_RATE, RATE = 2, 256, 0.1, 0.05
#: Bytes of text that are scored together, with the counts of all beginnings of words in them.
CHUNK_BYTES = 8_000_000
#: Beginnings a task gathers before it adds up equal ones.
GATHERED_AT_ONCE = 2_000_000
#: Hashes of words, or of their beginnings, that a task gathers before it deals them out.
DEALT_AT_ONCE = 1_000_000
#: What is added to each count of a word.
WORD_PRIOR = 0.1


class Model(NamedTuple):
    """What scoring needs. The first four parts are the same for all texts, and their size does not
    depend on the corpus; the beginnings of words, sorted, and how often each was seen are those
    that the texts at hand have."""

    ranks: dict[bytes, int]
    groups: np.ndarray
    slots: Slots
    layer: dict[str, np.ndarray]
    beginnings: np.ndarray
    seen: np.ndarray


def load_ranks(path: str) -> dict[bytes, int]:
    """The tokenizer's byte strings and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


class Found(NamedTuple):
    """Texts as words: the word at each place and where each text ends; and of each distinct word
    its ids, one word's after the other's, and how many. The last is the end mark."""

    own: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray

    def places(self) -> tuple[np.ndarray, ...]:
        """Where each id of the texts stands in ``ids``, where each text ends and each word begins."""
        begins = np.cumsum(self.lengths) - self.lengths
        n = self.lengths[self.own]
        upto = np.cumsum(n)
        return np.arange(upto[-1]) + np.repeat(begins[self.own] - upto + n, n), upto[self.ends - 1], upto - n


class Subwords:
    """Subword ids of words, remembered by the words' hashes; a text ends with ``end``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={})
        self.end = max(ranks.values()) + 1
        self.begins_word = np.zeros(self.end + 1, bool)
        self.begins_word[[self.end, *(i for said, i in ranks.items() if said.startswith(b" "))]] = True
        self.known: dict[int, bytes] = {}

    def _encoded(self, said: list[str]) -> list[bytes]:
        """The ids of each word, each with a space before it, as the bytes of 32-bit numbers."""
        ids = np.array(self.encoding.encode_ordinary("".join(said)), np.int32)
        begins = np.flatnonzero(self.begins_word[ids])
        if len(begins) == len(said):
            cuts, whole = (4 * np.append(begins, len(ids))).tolist(), ids.tobytes()
            return [whole[a:b] for a, b in zip(cuts, cuts[1:])]
        return [np.array(self.encoding.encode_ordinary(word), np.int32).tobytes() for word in said]

    def words(self, texts: pa.Array) -> Iterator[Found]:
        """The texts of a column, slice by slice."""
        for _, data, starts in slices(texts):
            words, before = hash_words(data, starts)
            at = word_places(data, starts)
            distinct, first, own = np.unique(words, return_index=True, return_inverse=True)
            if len(self.known) > 200_000:
                self.known.clear()
            until = np.minimum(np.append(at[1:], len(data)), starts[np.searchsorted(starts, at, "right")])
            hashes = distinct.tolist()
            ids = [self.known.get(word) for word in hashes]
            new = [i for i, found in enumerate(ids) if found is None]
            whole = data.tobytes()
            said = [" " + whole[a:b].lower().rstrip().decode("utf-8", "replace")
                    for a, b in zip(at[first[new]].tolist(), until[first[new]].tolist())] if new else []
            for i, found in zip(new, self._encoded(said) if new else []):
                ids[i] = self.known[hashes[i]] = found
            ids.append(np.array([self.end], np.int32).tobytes())
            yield Found(np.insert(own, before[1:], len(distinct)), before[1:] + np.arange(1, len(starts)),
                        np.frombuffer(b"".join(ids), np.int32), np.fromiter(map(len, ids), np.int64, len(ids)) // 4)


def word_beginnings(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every beginning of each word, up to each of its ids, and one for the whole word."""
    first = np.cumsum(lengths) - lengths
    so_far, found = np.zeros(len(lengths), np.uint64), np.zeros(len(ids), np.uint64)
    longer, nth = np.arange(len(lengths)), 0
    while len(longer := longer[lengths[longer] > nth]):
        at = first[longer] + nth
        found[at] = so_far[longer] = mix(so_far[longer] * BASE + ids[at].astype(np.uint64) + np.uint64(1))
        nth += 1
    return found, mix(so_far * BASE)


def _begin_layer(n_ids: int = N_GROUPS) -> dict[str, np.ndarray]:
    """A layer that knows nothing; the last row of ``id`` is what stands before a text."""
    random = np.random.default_rng(0)
    shapes = {"id": (n_ids + 1, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
              "value": (WIDTH, WIDTH), "out": (WIDTH, N_GROUPS)}
    back = np.arange(WINDOW - STEP, WINDOW)[:, None] - np.arange(WINDOW)
    return {k: random.normal(0, 0.25, s).astype(np.float32) for k, s in shapes.items()} | {
        "place": np.where(back < 0, -1e9, -np.log1p(np.maximum(back, 0))).astype(np.float32),
        "bias": np.zeros((1, N_GROUPS), np.float32), "within": np.zeros((n_ids, WIDTH), np.float32)}


def _exp(x: np.ndarray) -> np.ndarray:
    """The exponentials in place, each row scaled by its largest if any could overflow."""
    if x.max(initial=0) > 60:
        x -= x.max(-1, keepdims=True)
    return np.exp(x, out=x)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = _exp(x)
    x *= 1 / (x @ np.ones(x.shape[-1], np.float32) + TINY)[..., None]
    return x


def _through(m: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (m.reshape(-1, m.shape[-1]) @ weights).reshape(*m.shape[:-1], -1)


def _look_back(q: np.ndarray, k: np.ndarray, v: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """How much each place attends to those before it, not yet divided by the sum; what it finds
    there; and one divided by that sum. The last column of ``v`` is ones."""
    a = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
    a += place
    found = _exp(a) @ v
    each = 1 / (found[..., -1:] + TINY)
    return a, found[..., :-1] * each, each


def _attend(layer: dict[str, np.ndarray], seen: np.ndarray) -> dict[str, np.ndarray]:
    """Run windows of ids through the layer; ``seen`` holds what stands before each place. The last
    ``STEP`` places look back on all before them: ``h`` is what they make of it, ``p`` the group of
    the next id."""
    x = layer["id"].take(seen, 0)
    own = x[:, -STEP:]
    q, k = _through(own, layer["query"] * SCALE), _through(x, layer["key"])
    v = np.ones((*seen.shape, WIDTH + 1), np.float32)
    v[..., :-1] = _through(x, layer["value"])
    a, found, each = _look_back(q, k, v, layer["place"])
    h = own + found
    return {"x": x, "q": q, "k": k, "v": v, "a": a, "found": found, "each": each, "h": h,
            "p": _softmax(_through(h, layer["out"]) + layer["bias"])}


def prediction_tables(layer: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The layer with all that it can compute for each id alone, which scoring then looks up."""
    value = layer["id"] @ layer["value"]
    return layer | {"query": layer["id"] @ layer["query"] * SCALE, "key": layer["id"] @ layer["key"],
                    "value": np.hstack([value, np.ones((len(value), 1), np.float32)])}


def _looked_back(tables: dict[str, np.ndarray], seen: np.ndarray) -> np.ndarray:
    """What :func:`_attend` calls ``h``."""
    own = seen[:, -STEP:]
    return tables["id"].take(own, 0) + _look_back(tables["query"].take(own, 0), tables["key"].take(seen, 0),
                                                  tables["value"].take(seen, 0), tables["place"])[1]


def _likely_groups(tables: dict[str, np.ndarray], h: np.ndarray) -> np.ndarray:
    likely = _through(h, tables["out"])
    likely += tables["bias"].reshape(-1)
    return _exp(likely)


def predicted(tables: dict[str, np.ndarray], seen: np.ndarray) -> np.ndarray:
    """The probability of each group at the windows' last places, not yet divided by their sum."""
    return _likely_groups(tables, _looked_back(tables, seen))


class Slots(NamedTuple):
    """The ids in an order in which each group's stand together: the place of each id, where each
    group begins, and the log of each id's share of its group, in that order."""

    of: np.ndarray
    begins: np.ndarray
    share: np.ndarray

    def by_group(self, there: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
        """The places of ``there``, ids given by their slots, at which each group stands, with the
        group's first and last slot."""
        order = np.argsort(there, kind="stable")
        cuts = np.searchsorted(there[order], self.begins)
        for g in np.flatnonzero(np.diff(cuts)).tolist():
            for i in range(cuts[g], cuts[g + 1], 4096):
                yield order[i:min(i + 4096, cuts[g + 1])], self.begins[g], self.begins[g + 1]


def in_slots(groups: np.ndarray, counts: np.ndarray) -> Slots:
    """Slots for ids of these groups that were seen so often."""
    order = np.argsort(groups, kind="stable")
    of = np.empty(len(groups), np.min_scalar_type(len(groups)))
    of[order] = np.arange(len(groups))
    share = (counts + 0.5) / np.bincount(groups, counts + 0.5, N_GROUPS)[groups]
    return Slots(of, np.searchsorted(groups[order], np.arange(N_GROUPS + 1)), np.log(share[order]).astype(np.float32))


def _windows(slots: np.ndarray, ends: np.ndarray, nothing: int) -> tuple[np.ndarray, ...]:
    """Windows over texts: the ids before each place, the numbers of the last ``STEP`` places and
    whether they are in the text. Before a text stands ``nothing``."""
    begins = np.concatenate([[0], ends[:-1]])
    count = -(-(ends - begins) // STEP)
    text = np.repeat(np.arange(len(ends)), count)
    first = begins[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STEP
    before = first[:, None] + np.arange(STEP - WINDOW - 1, STEP - 1)
    seen = np.where(before >= begins[text][:, None], slots[np.clip(before, 0, len(slots) - 1)], slots.dtype.type(nothing))
    at = first[:, None] + np.arange(STEP)
    return seen, np.minimum(at, len(slots) - 1), at < ends[text][:, None]


class Training:
    """A layer that learns from texts as they come, in small batches of windows."""

    def __init__(self, layer: dict[str, np.ndarray], slots: Slots, rate: float):
        self.layer, self.slots, self.rate, self.step = {k: v.copy() for k, v in layer.items()}, slots, rate, 0
        self.squares = {k: np.full_like(v, 1e-8) for k, v in layer.items()}

    def _move(self, name: str, gradient: np.ndarray, rows=slice(None)) -> None:
        squares = self.squares[name][rows] + gradient * gradient
        self.squares[name][rows] = squares
        self.layer[name][rows] -= self.rate * gradient / np.sqrt(squares)

    def read(self, there: np.ndarray, ends: np.ndarray) -> None:
        """Learn from texts given as the slots of their ids, and their ends."""
        seen, at, mask = _windows(there, ends, len(self.slots.of))
        order = np.random.default_rng(self.step).permutation(len(seen))
        for i in range(0, len(seen), BATCH):
            part = order[i:i + BATCH]
            self.step += 1
            self._learn(seen[part], there[at[part]], mask[part])

    def _learn(self, seen: np.ndarray, there: np.ndarray, mask: np.ndarray) -> None:
        layer, r = self.layer, _attend(self.layer, seen)
        flat = lambda m: m.reshape(-1, m.shape[-1])
        scored = np.flatnonzero(mask)
        each = np.float32(1 / len(scored))
        d, h = flat(r["p"]), flat(r["h"])
        there = there.ravel()
        d[np.arange(len(d)), np.searchsorted(self.slots.begins, there, "right") - 1] -= 1
        d *= mask.reshape(-1, 1) * each
        dh = d @ layer["out"].T
        moves = [("out", h.T @ d), ("bias", d.sum(0, keepdims=True))]
        for places, a, b in self.slots.by_group(there[scored]):
            places = scored[places]
            own, within = h[places], layer["within"][a:b]
            p = _softmax(own @ within.T + self.slots.share[a:b])
            p[np.arange(len(p)), there[places] - a] -= 1
            p *= each
            dh[places] += p @ within
            self._move("within", p.T @ own, slice(a, b))
        dh = dh.reshape(r["h"].shape)
        # What each place attends to changes by how much more than the average it would help.
        dfound = np.empty((*dh.shape[:2], WIDTH + 1), np.float32)
        np.multiply(dh, r["each"], out=dfound[..., :-1])
        dfound[..., -1] = -(dfound[..., :-1] * r["found"]).sum(-1)
        dv = r["a"].transpose(0, 2, 1) @ dfound[..., :-1]
        da = dfound @ np.ascontiguousarray(r["v"].transpose(0, 2, 1))
        da *= r["a"]
        dq, dk = da @ r["k"] * SCALE, da.transpose(0, 2, 1) @ r["q"]
        dx = _through(dk, layer["key"].T) + _through(dv, layer["value"].T)
        dx[:, -STEP:] += dh + _through(dq, layer["query"].T)
        moves += [("query", flat(r["x"][:, -STEP:]).T @ flat(dq)), ("key", flat(r["x"]).T @ flat(dk)),
                  ("value", flat(r["x"]).T @ flat(dv)), ("place", da.sum(0))]
        order = np.argsort(seen, None, kind="stable")
        ids = seen.ravel()[order]
        first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        for name, gradient in moves:
            self._move(name, gradient)
        self._move("id", np.add.reduceat(flat(dx)[order], first), ids[first])


def _times_seen(model: Model, hashes: np.ndarray) -> np.ndarray:
    times = np.zeros(len(hashes), np.float32)
    if len(model.beginnings):
        order = np.argsort(hashes)  # neighbours are found close to each other
        hashes = hashes[order]
        at = np.minimum(np.searchsorted(model.beginnings, hashes), len(model.beginnings) - 1)
        times[order] = np.where(model.beginnings[at] == hashes, model.seen[at], np.float32(0))
    return times


def text_log10(model: Model, tables: dict[str, np.ndarray], found: Found) -> np.ndarray:
    """The log10 probability of each text; ``tables`` are the layer's :func:`prediction_tables`.

    The layer's prediction counts like one more word that began as this one did. What it gives to
    ids that begin words is what it holds likely after a whole word.
    """
    places, until, first = found.places()
    there = model.slots.of[found.ids][places]
    p, p_continued = np.ones((2, len(places)), np.float32)
    states = np.empty((len(places), WIDTH), np.float32)
    seen, at, mask = _windows(there, until, len(model.slots.of))
    for i in range(0, len(seen), 64):
        scored = mask[i:i + 64]
        to = at[i:i + 64][scored]
        states[to] = h = _looked_back(tables, seen[i:i + 64])[scored]
        likely = _likely_groups(tables, h)
        total = likely @ np.ones(N_GROUPS, np.float32)
        group = np.searchsorted(model.slots.begins, there[to], "right") - 1
        p[to] = likely[np.arange(len(to)), group] / total
        p_continued[to] = likely[:, CONTINUED:].sum(1) / total
    for to, a, b in model.slots.by_group(there):
        likely = _softmax(states[to] @ tables["within"][a:b].T + model.slots.share[a:b])
        p[to] *= likely[np.arange(len(to)), there[to] - a]

    hashes, whole = word_beginnings(found.ids, found.lengths)
    times = _times_seen(model, hashes)
    before = np.concatenate([[0], times[:-1]]).astype(np.float32)
    last = np.cumsum(found.lengths) - 1
    went_on, out_of = times[places], before[places]
    # Before a word stands the end of another one, or nothing; the end mark is in no count.
    went_on[first] = np.concatenate([[0], _times_seen(model, whole)[found.own[:-1]]])
    out_of[first] = np.concatenate([[0], times[last][found.own[:-1]]])
    p = np.maximum(p, 1e-30)
    ended = np.maximum(1 - p_continued[first], 1e-6)
    begun = p[first] / ended
    p[first] = ended
    p = (went_on + p) / (out_of + 1)
    p[first] *= begun
    return np.add.reduceat(np.log10(p), np.concatenate([[0], until[:-1]]), dtype=np.float64)


def first_directions(subwords: Subwords, texts: pa.Array) -> np.ndarray:
    """For each id, how much it speaks for each topic, by the frequent ids that begin words in ``texts``."""
    rows = []
    for found in subwords.words(texts):
        first = found.ids[np.cumsum(found.lengths) - found.lengths]
        rows += np.split(first[found.own], found.ends[:-1])
    counts = np.zeros((len(rows), subwords.end + 1), np.float32)
    for row, found in zip(counts, rows):
        np.add.at(row, found, 1)
    often = np.argsort(-counts.sum(0), kind="stable")[:2_000]
    often = often[subwords.begins_word[often]]
    shares = np.sqrt(counts[:, often] / np.maximum(1, counts.sum(1, keepdims=True)))
    directions = np.zeros((subwords.end + 1, N_TOPICS))
    if len(rows) > N_TOPICS:
        found = np.linalg.svd(shares - shares.mean(0), full_matrices=False)[2][:N_TOPICS].T
        directions[often, :found.shape[1]] = found
    return directions


def topic_sums(found: Found, directions: np.ndarray) -> np.ndarray:
    """Sums over texts: for each id its shares, its shares times the text's place in each topic, and
    how often it stands there. A last row has the number of texts and the sums of their places."""
    first = found.ids[np.cumsum(found.lengths) - found.lengths]
    n = np.diff(found.ends, prepend=0)
    at, times = np.unique(np.repeat(np.arange(len(n)), n) * len(directions) + first[found.own], return_counts=True)
    text, ids = np.divmod(at, len(directions))
    share = np.sqrt(times / n[text])
    places = [np.bincount(text, share * d[ids], len(n)) for d in directions.T]
    sums = np.stack([np.bincount(ids, w, len(directions)) for w in (share, *(share * p[text] for p in places))], 1)
    often = np.bincount(found.ids, np.repeat(np.bincount(found.own, minlength=len(found.lengths)), found.lengths),
                        len(directions))
    return np.vstack([np.column_stack([sums, often]), [len(n), *(p.sum() for p in places), 0]])


def id_groups(subwords: Subwords, sums: np.ndarray) -> np.ndarray:
    """The group of each id, the first factor of its probability, by the ids' :func:`topic_sums`.

    Ids that begin words stand with those that share their topics over all texts, and all ids with
    those that are about as frequent. Frequent ones have small groups, which are quick to predict.
    """
    together = sums[:-1, 1:-1] - sums[:-1, :1] * sums[-1, 1:-1] / max(1, sums[-1, 0])
    topics = ((together > 0) << np.arange(N_TOPICS)).sum(1) * subwords.begins_word
    often, groups = sums[:-1, -1], np.empty(len(topics), np.int16)
    for of_kind, first, end in ((subwords.begins_word, 0, CONTINUED), (~subwords.begins_word, CONTINUED, N_GROUPS)):
        ids = np.flatnonzero(of_kind)
        ids = ids[np.lexsort((-often[ids], topics[ids]))]
        upto = np.cumsum(np.sqrt(often[ids] + 0.5))
        groups[ids] = np.minimum(first + upto / upto[-1] * (end - first), end - 1)
    return groups


def _stored_words(found: Iterator[Found]) -> bytes:
    small = lambda x: x.astype(np.min_scalar_type(int(x.max(initial=0))))
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as out:
        out.write(pickle.dumps([tuple(map(small, words)) for words in found]))
    return sink.getvalue().to_pybytes()


def _restored_words(stored_words: bytes) -> Iterator[Found]:
    for own, ends, ids, lengths in pickle.loads(pa.input_stream(pa.py_buffer(stored_words), "zstd").read()):
        yield Found(own.astype(np.int64), ends.astype(np.int64), ids.astype(np.int32), lengths.astype(np.int64))


def _all_words(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[Found]:
    """The words of a column ``text``, or of chunks in which they are stored."""
    subwords = None
    for batch in batches:
        if "found" in batch.schema.names:
            for found in batch.column("found"):
                yield from _restored_words(found.as_py())
        else:
            subwords = subwords or Subwords(ranks)
            yield from subwords.words(batch.column("text"))


def _all_topic_sums(texts: DataFrame, ranks: dict[bytes, int], directions: np.ndarray) -> np.ndarray:
    """The :func:`topic_sums` of all texts, added up by the ids' places among them."""
    shared = texts.sparkSession.sparkContext.broadcast((ranks, directions))

    def summed(batches):
        ranks, directions = shared.value
        sums = np.zeros((len(directions) + 1, N_TOPICS + 2))
        for found in _all_words(batches, ranks):
            sums += topic_sums(found, directions)
        at = np.flatnonzero(sums)
        yield mix(at.astype(np.uint64)), at, sums.ravel()[at]

    def add_up(batches):
        _, at, value = unpack(batches, [np.uint64, np.int64, np.float64])
        at, value = _added_up([at], [value])
        yield pa.RecordBatch.from_pydict({"at": pa.array(at), "value": pa.array(value)})

    found = deal(texts, summed, 3).mapInArrow(add_up, "at long, value double").toArrow()
    sums = np.zeros((len(directions) + 1) * (N_TOPICS + 2))
    sums[found.column("at").to_numpy()] = found.column("value").to_numpy()
    return sums.reshape(-1, N_TOPICS + 2)


def _first_layer(ranks: dict[bytes, int], groups: np.ndarray, texts: pa.Array,
                 slots: Slots | None = None) -> dict[str, np.ndarray]:
    """A layer that starts from how often each group stands in the texts, trained on them. Without
    ``slots`` these texts also tell how frequent each id is."""
    samples = []
    for found in Subwords(ranks).words(texts):
        places, until, _ = found.places()
        samples.append((found.ids[places], until))
    often = sum((np.bincount(s[0], minlength=len(groups)) for s in samples), np.zeros(len(groups)))
    slots = slots or in_slots(groups, often)
    layer = _begin_layer(len(groups))
    often = np.bincount(groups, often, N_GROUPS) + (np.diff(slots.begins) > 0) + 1e-9
    layer["bias"] = np.log(often / often.sum()).astype(np.float32)[None]
    training = Training(layer, slots, FIRST_RATE)
    for ids, ends in samples * FIRST_EPOCHS:
        training.read(slots.of[ids], ends)
    return training.layer


def _added_up(hashes: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Equal hashes as one, with the sum of their times. The lists are emptied on the way, so that
    only one column is there twice."""
    found = np.concatenate(hashes)
    hashes.clear()
    order = np.argsort(found)
    found = found[order]
    first = np.flatnonzero(np.concatenate([found[:1] == found[:1], found[1:] != found[:-1]]))
    found = found[first]
    ordered = np.concatenate(times)[order]
    times.clear()
    return found, np.add.reduceat(ordered, first, dtype=np.float64)


def train(texts: DataFrame, ranks: dict[bytes, int], chunks: DataFrame | None = None) -> tuple[Model, DataFrame]:
    """Learn a model from the column ``text``; an empty table gives an untrained one.

    With it comes the stored table of all beginnings of words, as hashes ``at``, and how often each
    was seen, ``value``. What comes back to the driver are ``TOPIC_ROWS`` texts at most, a few sums
    per id of the tokenizer and the weights of one layer. ``chunks`` are the same texts already
    split into subwords.
    """
    context = texts.sparkSession.sparkContext
    sample = texts.select("text").orderBy(F.xxhash64("text")).limit(TOPIC_ROWS).toArrow()
    words = texts.select("text") if chunks is None else chunks.select("found")
    subwords = Subwords(ranks)
    sums = _all_topic_sums(words, ranks, first_directions(subwords, sample.column("text").combine_chunks()))
    groups = id_groups(subwords, sums)
    slots = in_slots(groups, sums[:-1, -1])
    begun_layer = _first_layer(ranks, groups, sample.column("text").slice(0, FIRST_ROWS).combine_chunks(), slots)
    shared = context.broadcast((ranks, slots, begun_layer))
    no_place = lambda n: np.full(n, -1, np.int32)

    def learn(batches):
        ranks, slots, begun_layer = shared.value
        training, weight, hashes, seen = Training(begun_layer, slots, RATE), 0, [], []
        for found in _all_words(batches, ranks):
            times = np.bincount(found.own, minlength=len(found.lengths)).astype(np.int32)
            each = np.repeat(times, found.lengths)
            begun, whole = word_beginnings(found.ids, found.lengths)
            hashes += [begun[:-1], whole[:-1]]
            seen += [each[:-1], times[:-1]]
            if sum(map(len, hashes)) > GATHERED_AT_ONCE:
                at, value = _added_up(hashes, seen)
                yield at, no_place(len(at)), value
                del at, value
            places, until, _ = found.places()
            training.read(slots.of[found.ids][places], until)
            weight += len(places)
        if hashes:
            at, value = _added_up(hashes, seen)
            yield at, no_place(len(at)), value
            del at, value
        moved = np.concatenate([[1.0], *((training.layer[k] - v).ravel() for k, v in begun_layer.items())]) * weight
        at = np.flatnonzero(moved)
        yield mix(at.astype(np.uint64)), at.astype(np.int32), moved[at]

    def add_up(batches):
        at, place, value = unpack(batches, [np.uint64, np.int32, np.float64])
        for of_layer in (False, True):
            mine = (place >= 0) == of_layer
            found, sums = _added_up([place[mine] if of_layer else at[mine]], [value[mine]])
            yield pa.RecordBatch.from_pydict({"at": pa.array(found.astype(np.int64)), "value": pa.array(sums),
                                              "of_layer": pa.array(np.full(len(found), of_layer))})

    # Sums are dealt out as they come, so that a task holds none while it trains the layer.
    learned = stored(deal(words, learn, 3, at_once=1).mapInArrow(add_up, "at long, value double, of_layer boolean"), "learned")
    changes = learned.where("of_layer").toArrow()
    moved = np.zeros(1 + sum(v.size for v in begun_layer.values()))
    moved[changes.column("at").to_numpy()] = changes.column("value").to_numpy()
    cuts = np.cumsum([1, *(v.size for v in begun_layer.values())])
    layer = {k: v + (moved[a:b] / max(1, moved[0])).astype(np.float32).reshape(v.shape)
             for (k, v), a, b in zip(begun_layer.items(), cuts, cuts[1:])}
    return Model(ranks, groups, slots, layer, np.zeros(0, np.uint64), np.zeros(0, np.float32)), learned.where(
        "not of_layer").select("at", "value")


def _chunks(rows: DataFrame, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """The rows packed into chunks of bounded size: a number, ``chunk``, and the ``rows``.

    With ``ranks``, texts are split into subwords once for all: ``found`` has their words, and in the
    rows a ``key`` of each text and ``n_tokens`` stand for it. A chunk is then ``held_out`` or not.
    """
    shared = rows.sparkSession.sparkContext.broadcast(ranks)

    def parts(batches):
        for batch in batches:
            for part in ([batch] if shared.value is None else [
                    batch.filter(batch.column("held_out")), batch.filter(pc.invert(batch.column("held_out")))]):
                ends = np.cumsum(pc.binary_length(part.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
                cuts = np.flatnonzero(np.diff(ends // CHUNK_BYTES)) + 1
                for a, b in zip([0, *cuts], [*cuts, len(ends)]):
                    if a < b:
                        yield part.slice(a, b - a)

    def pack_rows(batches):
        number = TaskContext.get().partitionId() << 32
        subwords = shared.value and Subwords(shared.value)
        for part in parts(batches):
            chunk = {"chunk": pa.array([number], pa.int64())}
            if subwords:
                text, keys, counts = part.column("text"), [], []
                for _, data, starts in slices(text):
                    words, before = hash_words(data, starts)
                    keys.append(_text_keys(words, before).astype(np.int64))
                    counts.append(np.diff(before) + 1)
                chunk |= {"held_out": part.column("held_out").slice(0, 1),
                          "found": pa.array([_stored_words(subwords.words(text))], pa.binary())}
                part = pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
                    "key": pa.array(np.concatenate(keys)), "n_tokens": pa.array(np.concatenate(counts))})
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(part)
            yield pa.RecordBatch.from_pydict(chunk | {"rows": pa.array([sink.getvalue().to_pybytes()], pa.binary())})
            number += 1

    return rows.mapInArrow(pack_rows, "chunk long, " + "held_out boolean, found binary, " * bool(ranks) + "rows binary")


def _unpacked(rows: bytes) -> pa.Table:
    return pa.ipc.open_stream(rows).read_all().combine_chunks()


def _with_times_seen(chunks: DataFrame, beginnings: DataFrame, ranks: Broadcast) -> DataFrame:
    """The chunks with ``seen``: those beginnings of their words that training saw, and how often.

    Chunks and counts meet by the beginnings' hashes, so no task holds all counts.
    """
    column = "found" if "found" in chunks.columns else "rows"
    both = (chunks.select("chunk", column).withColumns({"at": F.lit(None).cast("long"), "value": F.lit(None).cast("double")})
            .unionByName(beginnings, allowMissingColumns=True))

    def asked_and_counted(batches):
        subwords = Subwords(ranks.value[0]) if column == "rows" else None
        for batch in batches:
            counted = batch.filter(pc.is_valid(batch.column("at")))
            if counted.num_rows:
                # Counts are negative, which tells them from the numbers of chunks.
                yield counted.column("at").to_numpy().view(np.uint64), -counted.column("value").to_numpy().astype(np.int64)
            asking = batch.filter(pc.is_null(batch.column("at")))
            for number, packed in zip(asking.column("chunk").to_pylist(), asking.column(column)):
                texts = _restored_words(packed.as_py()) if subwords is None else subwords.words(
                    _unpacked(packed.as_py()).column("text").combine_chunks())
                hashes = np.unique(np.concatenate([np.zeros(0, np.uint64), *(
                    np.unique(np.concatenate(word_beginnings(found.ids, found.lengths)))
                    for found in texts)]))
                yield hashes, np.full(len(hashes), number, np.int64)

    def answered(batches):
        hashes, about = unpack(batches, [np.uint64, np.int64])
        order = np.lexsort((hashes, about))
        hashes, about = hashes[order], about[order]
        n = int(np.searchsorted(about, 0))
        order = np.argsort(hashes[:n])
        counted, times = hashes[:n][order], -about[:n][order]
        if not n:
            return
        asked, chunk = hashes[n:], about[n:]
        at = np.minimum(np.searchsorted(counted, asked), n - 1)
        known = counted[at] == asked
        asked, chunk, times = asked[known], chunk[known], times[at[known]].astype(np.float32)
        cuts = np.flatnonzero(np.diff(chunk, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(chunk)]):
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array(chunk[a:a + 1]), "hashes": pa.array([asked[a:b].tobytes()], pa.binary()),
                "times": pa.array([times[a:b].tobytes()], pa.binary())})

    # Stored, so that what was shuffled for them has left the disks before the chunks are shuffled too.
    answers = stored(deal(both, asked_and_counted, 2, DEALT_AT_ONCE).mapInArrow(
        answered, "chunk long, hashes binary, times binary"), "answers")
    return chunks.join(answers.groupBy("chunk").agg(F.collect_list(F.struct("hashes", "times")).alias("seen")),
                       "chunk", "left")


def _text_keys(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One number for each text, from its words and their order."""
    place = np.arange(len(words)) - np.repeat(before[:-1], np.diff(before))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(mix(words + place.astype(np.uint64) * BASE), out=sums[1:])
    return mix(sums[before[1:]] - sums[before[:-1]] + np.diff(before).astype(np.uint64))


def _word_scores(documents: DataFrame) -> DataFrame:
    """For each text ``key``, the sum of log10 word counts and the words known from training; and
    the number of distinct training words, in parts.

    Words and texts meet by the words' hashes, so no task holds the vocabulary.
    """
    def counted(batches):
        for batch in batches:
            held_out = np.array(batch.column("held_out").to_pylist(), bool)
            for row, data, starts in slices(batch.column("text")):
                words, before = hash_words(data, starts)
                keys = _text_keys(words, before)
                learned = (~held_out[row:row + len(keys)]).astype(np.uint64)
                text = np.repeat(np.arange(len(keys), dtype=np.uint64), np.diff(before))
                order = np.lexsort((text, words))
                words, text = words[order], text[order]
                new = np.flatnonzero(np.concatenate([words[:1] == words[:1], (words[1:] != words[:-1])
                                                     | (text[1:] != text[:-1])]))
                times = np.diff(np.append(new, len(words))).astype(np.uint32)
                yield (words[new], keys[text[new]].astype(np.int64),
                       times * 2 + learned[text[new]].astype(np.uint32))

    def looked_up(batches):
        words, keys, times = unpack(batches, [np.uint64, np.int64, np.uint32])
        order = np.argsort(words)
        words, keys, times = words[order], keys[order], times[order]
        starts = np.flatnonzero(np.concatenate([words[:1] == words[:1], words[1:] != words[:-1]]))
        if not len(words):
            return
        times, learned = times >> 1, times & 1
        counts = np.add.reduceat((times * learned).astype(np.int64), starts)
        mine = np.repeat(counts, np.diff(np.append(starts, len(words))))
        texts, own = np.unique(keys, return_inverse=True)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([int(words[0] >> np.uint64(1))]), "distinct": pa.array([int((counts > 0).sum())]),
            "keys": pa.array([texts.tobytes()], pa.binary()),
            "sums": pa.array([np.bincount(own, times * np.log10(mine + WORD_PRIOR)).tobytes()], pa.binary()),
            "known": pa.array([np.bincount(own, times * (mine > 0)).tobytes()], pa.binary())})

    return deal(documents, counted, 3, DEALT_AT_ONCE).mapInArrow(
        looked_up, "part long, distinct long, keys binary, sums binary, known binary")


def _summed_by_text(parts: DataFrame) -> DataFrame:
    """Add up the parts of each text's word score: ``key``, ``word_sum``, ``n_known``."""
    def rows(batches):
        for batch in batches:
            for keys, sums, known in zip(*(batch.column(c).to_pylist() for c in ("keys", "sums", "known"))):
                yield (np.frombuffer(keys, np.uint64), np.frombuffer(sums), np.frombuffer(known))

    def added(batches):
        keys, sums, known = unpack(batches, [np.uint64, np.float64, np.float64])
        keys, own = np.unique(keys, return_inverse=True)
        yield pa.RecordBatch.from_pydict({
            "key": pa.array(keys.astype(np.int64)), "word_sum": pa.array(np.bincount(own, sums, len(keys))),
            "n_known": pa.array(np.bincount(own, known, len(keys)).astype(np.int64))})

    return deal(parts.select("keys", "sums", "known"), rows, 3).mapInArrow(
        added, "key long, word_sum double, n_known long")


def score_texts(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Score each row of ``doc_id``, ``text``, ``held_out``, learning from those not held out.

    ``n_tokens`` counts words and one end mark, ``n_known`` those seen in training,
    ``train_tokens`` all of training. ``base_score`` sums the words' smoothed log10 frequencies,
    ``score`` is the model's log10 probability of the text. Null texts are empty: an end mark
    alone. A null ``held_out`` counts as held out. Repeated rows are scored alike and count in
    training as often as they stand. ``ranks_path`` defaults to a file in ``TOKENIZER_DIR``.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                            F.coalesce("held_out", F.lit(True)).alias("held_out"))
    ranks = load_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    chunks = stored(_chunks(rows, ranks), "chunks")
    model, beginnings = train(rows.where("not held_out"), ranks, chunks.where("not held_out"))
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        model = shared.value
        tables = prediction_tables(model.layer)
        for packed_rows, found, seen in (r for batch in batches for r in zip(*map(batch.column, ("rows", "found", "seen")))):
            parts = seen.as_py() or []
            hashes = np.frombuffer(b"".join(part["hashes"] for part in parts), np.uint64)
            order = np.argsort(hashes)
            model = model._replace(beginnings=hashes[order], seen=np.frombuffer(
                b"".join(part["times"] for part in parts), np.float32)[order])
            scores = [text_log10(model, tables, words) for words in _restored_words(found.as_py())]
            yield from _unpacked(packed_rows.as_py()).append_column("score", pa.array(np.concatenate(scores))).to_batches()

    texts = stored(_with_times_seen(chunks, beginnings, shared).select("rows", "found", "seen").mapInArrow(
        scored, "doc_id long, held_out boolean, key long, n_tokens long, score double"), "texts")
    parts = stored(_word_scores(rows), "words")
    trained = texts.where("not held_out").agg(
        F.coalesce(F.sum("n_tokens"), F.lit(0)), F.count(F.lit(1))).first()
    n, ends = trained[0], trained[1]
    distinct = (parts.agg(F.sum("distinct")).first()[0] or 0) + (ends > 0)
    total = float(np.log10(n + WORD_PRIOR * (distinct + 1)))
    end = float(np.log10(ends + WORD_PRIOR))
    # A text that stands several times reached each word several times, with the same sum.
    copies = texts.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    words = _summed_by_text(parts).join(copies, "key").select(
        "key", (F.col("word_sum") / F.col("copies")).alias("word_sum"),
        (F.col("n_known") / F.col("copies")).cast("long").alias("n_known"))
    return texts.join(words, "key", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.coalesce("n_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.coalesce("word_sum", F.lit(0.0)) + end - F.col("n_tokens") * total).alias("base_score"), "score")
