"""Packing rows for a shuffle keeps every row, in its part, without holding them several times."""

import tracemalloc

import numpy as np

from rillet.llm import dealing, language_model


def _rows(n_times: int, n: int):
    random = np.random.default_rng(3)
    for _ in range(n_times):
        yield random.integers(0, 2**64, n, np.uint64), np.arange(n, dtype=np.int32), random.random(n)


def test_packed_rows_stand_in_the_part_of_their_hash():
    rows = [np.concatenate(c) for c in zip(*_rows(3, 1_000))]
    (batch,) = dealing.packed(_rows(3, 1_000), 7)
    assert batch.column("part").to_pylist() == list(range(7))
    hashes, numbers, values = dealing.unpack([batch], [np.uint64, np.int32, np.float64])
    order = np.argsort(rows[0])
    assert all(np.array_equal(got, c[order]) for got, c in zip((hashes, numbers, values), rows))
    sizes = [len(x) // 8 for x in batch.column("c0").to_pylist()]
    assert np.array_equal(np.repeat(range(7), sizes), [int(h) * 7 >> 64 for h in hashes])


def test_packing_holds_rows_less_than_three_times():
    tracemalloc.start()
    try:
        for _ in dealing.packed(_rows(10, 100_000), 50):
            pass
        assert tracemalloc.get_traced_memory()[1] < 2.5 * 1_000_000 * 20
    finally:
        tracemalloc.stop()


def test_packed_rows_are_sent_in_pieces():
    sent = list(dealing.packed(_rows(10, 100_000), 50))
    assert max(batch.nbytes for batch in sent) <= dealing.SENT_AT_ONCE
    assert [part for batch in sent for part in batch.column("part").to_pylist()] == list(range(50))


def test_rows_can_be_dealt_out_as_they_come():
    made = []
    rows = (made.append(i) or columns for i, columns in enumerate(_rows(3, 1_000)))
    sent = [(len(made), batch.num_rows) for batch in dealing.packed(rows, 7, at_once=1)]
    assert sent == [(1, 7), (2, 7), (3, 7)]


def test_equal_hashes_are_added_up_without_holding_them_several_times():
    n = 1_000_000
    tracemalloc.start()
    try:
        hashes = [np.arange(n // 10, dtype=np.uint64) * np.uint64(7 + i % 2) for i in range(10)]
        times = [np.full(n // 10, i, np.int32) for i in range(10)]
        found, sums = language_model._added_up(hashes, times)
        assert tracemalloc.get_traced_memory()[1] < 3 * 12 * n
    finally:
        tracemalloc.stop()
    want = np.bincount(np.arange(n // 10) * 7, minlength=n) * 20 + np.bincount(np.arange(n // 10) * 8, minlength=n) * 25
    assert np.array_equal(sums, want[found.astype(np.int64)]) and sums.sum() == want.sum()
    assert np.all(found[1:] > found[:-1])
