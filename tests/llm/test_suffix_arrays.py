"""Suffix arrays and the repeated strings found with them, against plain comparisons."""

import random

import numpy as np
import pandas as pd
import pytest

from liftlog.llm import suffix_dedup

LENGTH = suffix_dedup.LENGTH


def _words(text: bytes) -> np.ndarray:
    return suffix_dedup._words(np.frombuffer(text + b"\xff" * (2 * LENGTH + 7), np.uint8))


@pytest.mark.parametrize("letters", [b"a", b"ab\0", b"abcdefgh"])
def test_suffixes_are_sorted_and_neighbours_compared(letters):
    rng = random.Random(len(letters))
    part = bytes(rng.choice(letters) for _ in range(150))
    text = part + b"\xff" + part[20:] + b"\xff" + part[:90] + b"\xff"
    order = suffix_dedup.suffix_order(_words(text)[:len(text)])
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:] + b"\xff\xff")
    shared = suffix_dedup.shares_prefix(_words(text), order, np.ones(len(text), bool))
    for before, at in zip(order, order[1:]):
        assert shared[at] == (text[at:at + LENGTH] == text[before:before + LENGTH] and at + LENGTH <= len(text))


@pytest.mark.parametrize("shard_bytes", [1, 300, 10**6])
def test_repeats_are_found_within_and_across_shards(monkeypatch, shard_bytes):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard_bytes)
    rng = random.Random(shard_bytes)
    rows = []
    for key in range(4):  # equal strings always have equal keys
        base = bytes([65 + key]).join(bytes(rng.choice(b"ab\0") for _ in range(9)) for _ in range(20))
        for doc_id in (1, 2, 2, 5, 7):
            cut = rng.randint(0, 100)
            rows.append((key, doc_id, 1000 * len(rows), base[cut:cut + rng.randint(LENGTH, 90)]))
    first, gone = {}, set()
    for _, doc_id, start, stretch in rows:
        for i in range(len(stretch) - LENGTH + 1):
            if first.setdefault(stretch[i:i + LENGTH], doc_id) < doc_id:
                gone |= {(doc_id, start + i + j) for j in range(LENGTH)}
    table = pd.DataFrame(rows, columns=["key", "doc_id", "start", "stretch"])
    spans = pd.concat(suffix_dedup._repeats(table[i:i + 3] for i in range(0, len(table), 3)))
    assert gone and gone == {(s.doc_id, at) for s in spans.itertuples() for at in range(s.start, s.end)}
