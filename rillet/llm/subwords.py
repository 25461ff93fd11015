"""Encode texts as subword ids with a byte-pair vocabulary, and decode ids into text.

The merges of the vocabulary are compiled into a deterministic automaton that reads tokens, not
letters. It accepts exactly the sequences that merging leaves, so a word is encoded by following
the only accepted path through it, in one pass over its letters.

* It begins with one state, where every single letter may follow every other.
* Each merge of ``a`` and ``b`` adds one gadget: after ``a`` a new state, like the old one but
  without ``b``; and wherever ``a`` may come, the new token ``ab``, which leads where ``b`` led.

All states allow nearly all tokens, so a state keeps the tokens that it lacks. They are numbered so
that what a gadget takes away is one range of numbers: ``b`` and every later token that begins
with it. The 49,000 merges of a common vocabulary give half a million ranges.
"""

from __future__ import annotations

import functools
import json
import os
import re
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY_FILE = "word_bpe_49k.json"
#: Ends a word inside the automaton; no letter of a byte-level vocabulary is this one.
END, GAP = "\0", "\1"
#: Bytes of texts that are encoded at once, or one longer text, and the runs of anything but blanks
#: whose ids a task remembers from one such group to the next.
GROUP_BYTES, PIECES_KEPT = 1 << 22, 1 << 19
#: Letters of words that go through the automaton together, or one longer word, and ids that are
#: decoded together, or one longer text. Both take some hundred bytes for each.
LETTERS_AT_ONCE, IDS_AT_ONCE = 1 << 18, 1 << 18


def token_order(merges: list[tuple[str, str]], letters: list[str]) -> tuple[dict[str, int], dict[str, int]]:
    """A number for each token, and the number after the last token that begins with it.

    A merged token comes right after its first half, before the older tokens with that half.
    """
    longer: dict[str, list[str]] = {}
    for a, b in merges:
        longer.setdefault(a, []).append(a + b)
    number: dict[str, int] = {}
    after: dict[str, int] = {}
    waiting = [(token, False) for token in letters]
    while waiting:
        token, done = waiting.pop()
        if done:
            after[token] = len(number)
            continue
        number[token] = len(number)
        waiting.append((token, True))
        waiting.extend((made, False) for made in longer.get(token, ()))
    return number, after


def compile_merges(merges: list[tuple[str, str]], letters: list[str]) -> dict[str, tuple[int, list[int]]]:
    """For each token that can occur, its number and the state after it.

    A state is the sorted bounds of the number ranges that may not follow: a token may follow if
    an even number of bounds is not above its own number.
    """
    number, after = token_order(merges, letters)
    leads_to: dict[str, list[int]] = {letter: [] for letter in letters}
    newest: dict[str, str] = {}
    for a, b in merges:
        made = a + b
        if a in leads_to and b in leads_to and not bisect_right(leads_to[a], number[b]) & 1:
            leads_to[made] = leads_to[b]
            lacking = leads_to[a].copy()
            # Tokens that begin with b and are older than this merge may still follow.
            insort(lacking, number[b])
            insort(lacking, number[newest[b]] if b in newest else after[b])
            leads_to[a] = lacking
        newest[a] = made
    return {token: (number[token], state) for token, state in leads_to.items()}


class Automaton:
    """The compiled merges as arrays, which encode many words at once.

    The letters of a token are a path in a tree. ``arcs`` are the sorted numbers node * LETTERS +
    letter, ``nodes`` where they lead. Bounds of all states lie in one array, each above its state
    times STATE, so one binary search tells whether a token may follow. All of them fit 32 bits,
    which keeps the searches in the processor's cache.
    """

    LETTERS, STATE = 1 << 9, 1 << 17

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]]):
        made = {a + b for a, b in merges}
        tokens = compile_merges(merges, [t for t in ids if t not in made])
        numbered = {"": 0}
        for token in tokens:
            for end in range(1, len(token) + 1):
                numbered.setdefault(token[:end], len(numbered))
        arcs = np.array([numbered[path[:-1]] * self.LETTERS + ord(path[-1])
                         for path in numbered if path], np.int64)
        order = np.argsort(arcs)
        self.arcs, self.nodes = arcs[order].astype(np.int32), (order + 1).astype(np.int32)
        self.id = np.full(len(numbered), -1, np.int32)
        self.number, self.state = (np.zeros(len(numbered), np.int32) for _ in range(2))
        states = {id(state): state for _, state in tokens.values()}
        if max(len(states) * self.STATE, len(numbered) * self.LETTERS) >> 31 or len(ids) >= self.STATE:
            raise ValueError("the vocabulary is too large")
        place = {key: i + 1 for i, key in enumerate(states)}
        for token, (number, state) in tokens.items():
            node = numbered[token]
            self.id[node], self.number[node], self.state[node] = ids[token], number, place[id(state)]
        lengths = [0, *map(len, states.values())]
        self.first = np.concatenate([[0], np.cumsum(lengths)])
        self.bounds = (np.repeat(np.arange(len(lengths)), lengths) * self.STATE
                       + np.fromiter((b for state in states.values() for b in state), np.int64)).astype(np.int32)

    def _tokens(self, letters: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every token that stands anywhere in the letters: its start, its end and its node."""
        start, node, length, found = np.arange(len(letters)), np.zeros(len(letters), np.int32), 0, []
        while len(start):
            wanted = node * self.LETTERS + letters[start + length]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            goes_on = self.arcs[arc] == wanted
            start, node, length = start[goes_on], self.nodes[arc[goes_on]], length + 1
            whole = self.id[node] >= 0
            found.append((start[whole], start[whole] + length, node[whole]))
        return tuple(map(np.concatenate, zip(*found)))

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as packed 32-bit numbers: its only path through the automaton."""
        return [ids for a, b in _groups([len(word) for word in words], LETTERS_AT_ONCE)
                for ids in self._paths(words[a:b])]

    def _paths(self, words: list[str]) -> list[bytes]:
        # A gap after each word keeps its last place apart from the next word's first.
        text = "".join([word + END + GAP for word in words])
        letters = np.frombuffer(text.encode("utf-16-le"), np.uint16).astype(np.int32)
        ends = np.flatnonzero(letters == ord(GAP))
        begins = np.concatenate([[0], ends[:-1] + 1])
        start, end, node = self._tokens(letters)
        place = start - begins[np.searchsorted(begins, start, "right") - 1]
        order = np.argsort(place, kind="stable")
        start, end, node, place = start[order], end[order], node[order], place[order]
        # For each place that a path reaches: the state there, its last token and where that began.
        state = np.full(len(letters), -1, np.int32)
        state[begins] = 0
        last, came = np.full(len(letters), -1), np.zeros(len(letters), np.int64)
        steps = np.flatnonzero(np.diff(place, prepend=-1))
        for low, high in zip(steps, [*steps[1:], len(place)]):
            at = np.arange(low, high)[state[start[low:high]] >= 0]
            before = state[start[at]]
            below = np.searchsorted(self.bounds, before * self.STATE + self.number[node[at]], "right")
            at = at[(below - self.first[before]) % 2 == 0]
            state[end[at]], last[end[at]], came[end[at]] = self.state[node[at]], node[at], start[at]
        if (last[ends] < 0).any():
            raise ValueError("the vocabulary lacks a letter of these words")
        on_path, at = np.zeros(len(letters), bool), ends
        while len(at):
            on_path[at] = True
            at = came[at]
            at = at[last[at] >= 0]
        ids = self.id[last[on_path]].tobytes()
        cuts = [0, *(4 * np.cumsum(on_path)[ends]).tolist()]
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


class Subwords:
    """A vocabulary file's normaliser and word splitter, with its merges as an automaton.

    ``content`` is the JSON text of a byte-pair tokenizer whose words end in a suffix. Special
    tokens in a text are found first, as they are written.
    """

    def __init__(self, content: str):
        rules = json.loads(content)
        model, special = rules["model"], rules["added_tokens"]
        suffix = model["end_of_word_suffix"]
        if (model["type"] != "BPE" or not suffix
                or not any(step["type"] == "Lowercase" for step in rules["normalizer"]["normalizers"])
                or any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in special)):
            raise ValueError("not a byte-pair vocabulary of lower-case words with ends and plain special tokens")
        inner = lambda token: token[:-len(suffix)] + END if token.endswith(suffix) else token
        merges = [tuple(map(inner, m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
        self.automaton = Automaton({inner(token): i for token, i in model["vocab"].items()}, merges)
        whole = Tokenizer.from_str(content)
        self.normalise, self.split = whole.normalizer.normalize_str, whole.pre_tokenizer.pre_tokenize_str
        # Printable ASCII is its own normal form but for case, and any library splits it alike.
        pattern = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.plain_words = regex.compile(pattern).findall
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in special}
        self.special_pattern = re.compile("(" + "|".join(
            re.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")")
        self.pieces: dict[bytes, bytes] = {}

    def words(self, piece: bytes) -> list[str]:
        """The words of a run of anything but blanks; special tokens stand among them."""
        if piece.isalpha():  # ASCII letters alone are one word
            return [piece.decode().lower()]
        text = piece.decode("utf-8", "replace")
        if text.isascii() and text.isprintable() and not self.special_pattern.search(text):
            return self.plain_words(text.lower())
        found = []
        for part in self.special_pattern.split(text):
            if part in self.special:
                found.append(part)
            elif part:
                found += [word for word, _ in self.split(self.normalise(part))]
        return found

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of whole texts, as packed 32-bit numbers.

        Each run of anything but blanks is split and encoded once, and remembered for later texts.
        """
        if len(self.pieces) > PIECES_KEPT:
            self.pieces = {}
        pieces = [text.split() for text in texts]
        new = list(set().union(*pieces) - self.pieces.keys())
        split = [self.words(piece) for piece in new]
        words = list({word for words in split for word in words} - self.special.keys())
        ids = dict(zip(words, self.automaton.encode(words))) | self.special
        known = self.pieces
        known.update((piece, b"".join([ids[w] for w in words])) for piece, words in zip(new, split))
        return [b"".join(map(known.__getitem__, found)) for found in pieces]


class Labels:
    """What a vocabulary file calls its ids. Decoding needs no more of it."""

    def __init__(self, content: str):
        rules = json.loads(content)
        names = {i: token for token, i in rules["model"]["vocab"].items()} | {
            t["id"]: t["content"] for t in rules["added_tokens"]}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())

    def decode(self, ids: pa.Array) -> Iterator[pa.Array]:
        """The labels of each list of ids, joined by spaces, part by part; a null list is empty."""
        lengths = pc.fill_null(pc.list_value_length(ids), 0)
        for a, b in _groups(lengths, IDS_AT_ONCE):
            labels = pc.take(self.names, ids.slice(a, b - a).flatten().cast(pa.int64()))
            yield pc.binary_join(pa.ListArray.from_arrays(_offsets(lengths[a:b]), labels), " ")


def _offsets(lengths) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(np.asarray(lengths, np.int64))]), pa.int32())


def _groups(lengths, at_once: int) -> Iterator[tuple[int, int]]:
    """Bounds of neighbours that are about ``at_once`` long together, or one longer one."""
    group = np.cumsum(np.asarray(lengths, np.int64)) // at_once
    cuts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
    return zip(cuts, [*cuts[1:], len(group)])


@functools.lru_cache(maxsize=2)
def _compiled(content: str) -> Subwords:
    """One automaton for each vocabulary and Python worker, whatever the number of tasks."""
    return Subwords(content)


@functools.lru_cache(maxsize=2)
def _labels(content: str) -> Labels:
    return Labels(content)


def load_vocabulary(path: str | None = None) -> str:
    """The text of the vocabulary file; by default ``VOCABULARY_FILE`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def encode(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """The subword ids of whole texts, an array of int; null and blank texts have none.

    ``vocabulary`` is the text of a vocabulary file. It is sent to each executor once and
    compiled there, so nothing that is shared grows with the texts.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        subwords = _compiled(shared.value)
        for column in columns:
            texts = pc.fill_null(column.cast(pa.large_binary()), b"")
            for a, b in _groups(pc.binary_length(texts), GROUP_BYTES):
                packed = subwords.encode(texts.slice(a, b - a).to_pylist())
                yield pa.ListArray.from_arrays(_offsets([len(p) // 4 for p in packed]),
                                               pa.array(np.frombuffer(b"".join(packed), np.int32)))
        subwords.pieces = {}  # workers wait for other tasks, and then hold no memory for this one

    # Spark computes a deterministic function anew for each column made from it.
    return ids.asNondeterministic()(text.cast("string"))


def decode(spark: SparkSession, ids: Column, vocabulary: str) -> Column:
    """The text of subword ids: each id's label, joined by spaces. Null gives the empty text.

    Word ends stay visible as the vocabulary writes them. An id that it lacks gives null.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def text(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = _labels(shared.value)
        for lists in columns:
            yield from labels.decode(lists)

    return text(ids)
