"""Subword ids equal those of the tokenizers library, on made-up texts and on stored ones."""

import hashlib
import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillet.llm import jobs, subwords

#: Merges of made-up words: one that overlaps itself, one that can't happen after the first, and
#: one of a token with its own longer form.
MERGES = [("a", "b"), ("b", "c"), ("a", "a"), ("ab", "c"), ("aa", "a"), ("b", "c\0"), ("ab", "ab")]


@pytest.fixture(scope="module")
def vocabulary():
    return subwords.load_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    whole = Tokenizer.from_str(vocabulary)
    whole.no_truncation()
    whole.no_padding()
    return whole


def _merge_step_by_step(word):
    tokens = [*word[:-1], word[-1] + subwords.END]
    for a, b in MERGES:
        i = 0
        while i < len(tokens) - 1:
            if tokens[i:i + 2] == [a, b]:
                tokens[i:i + 2] = [a + b]
            i += 1
    return tokens


def test_the_only_path_is_what_merging_leaves():
    letters = [x + end for x in "abc" for end in ("", subwords.END)]
    ids = {token: i for i, token in enumerate(dict.fromkeys([*letters, *(a + b for a, b in MERGES)]))}
    names = {i: token for token, i in ids.items()}
    rng = random.Random(5)
    words = ["".join(rng.choice("aabbc") for _ in range(rng.randrange(1, 12))) for _ in range(3000)]
    encoded = subwords.Automaton(ids, MERGES).encode(words)
    got = [[names[i] for i in np.frombuffer(e, np.int32).tolist()] for e in encoded]
    assert got == [_merge_step_by_step(word) for word in words]


def test_odd_texts_encode_as_the_library_does(spark, vocabulary, library):
    rng = random.Random(2)
    letters = "aabcdeeefghiiklmnooprsttuvwyzéèßΣσ日本 \t\n.,'!?-_<|>/w019̸́\x00\x1c\x85\xa0　😀"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(3000)]
    texts += ["<|endoftext|>", "a<|startoftext|>B <|EndOfText|>", "", " \n", "ab" * 30_000, None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = rows.select("doc_id", subwords.encode(spark, F.col("text"), vocabulary).alias("ids"))
    got = encoded.withColumn("said", subwords.decode(spark, F.col("ids"), vocabulary)).orderBy("doc_id").collect()
    want = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [r.ids for r in got] == want
    assert [r.said for r in got] == [library.decode(ids, skip_special_tokens=False) for ids in want]


def test_memory_does_not_grow_with_a_column(vocabulary):
    words = ["".join(letters) for letters in itertools.product("etaoinshr", repeat=6)][:400_000]
    automaton, labels = subwords.Subwords(vocabulary).automaton, subwords.Labels(vocabulary)
    tracemalloc.start()
    try:
        automaton.encode(words)
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()
    ids = pa.array([[320] * 1_000] * 5_000, pa.list_(pa.int32()))
    held = pa.total_allocated_bytes()
    assert max(pa.total_allocated_bytes() - held for _ in labels.decode(ids)) < 20e6


def test_null_ids_decode_to_the_empty_text(spark, vocabulary):
    rows = spark.createDataFrame([(None,), ([],), ([320, 321],)], "ids array<int>")
    assert [r[0] for r in rows.select(subwords.decode(spark, F.col("ids"), vocabulary)).collect()] == [
        "", "", "a</w> b</w>"]


def test_job_gives_the_digests_of_every_odd_row(spark, odd, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    got = jobs.subword_round_trips(spark, odd).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(got) == spark.read.parquet(f"{odd}/documents.parquet").count()
    for row in got[::7]:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
