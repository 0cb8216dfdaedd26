"""Document fingerprints as Merkle trees over sections and paragraphs.

A fingerprint lists a document's tree from the root down: equal roots mean
equal texts, and where two trees part shows which paragraph was edited. Long
paragraphs have passages of their own below them, cut where their words say so.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SECTION_BREAK = re.compile(r"\n[^\S\n]*\n\s*")
#: One word in so many ends a passage, by its checksum, so that an edit moves no border but its own.
PASSAGE_WORDS = 4
WORD = re.compile(r"\S*\s*")


def _digest(parts: list[bytes]) -> bytes:
    return hashlib.blake2b(b"".join(parts), digest_size=16).digest()


def _passages(paragraph: str) -> list[str]:
    out, start = [], 0
    for word in WORD.finditer(paragraph):
        if word.end() > start and sum(word[0].strip().encode()) % PASSAGE_WORDS == 0:
            out.append(paragraph[start:word.end()])
            start = word.end()
    return [*out, paragraph[start:]] if start < len(paragraph) or not out else out


def tree(text: str) -> list[list[list[str]]]:
    """Sections of paragraphs of passages, each passage by its digest."""
    return [[[hashlib.blake2b(p.encode(), digest_size=4).hexdigest() for p in _passages(paragraph)]
             for paragraph in section.split("\n")] for section in SECTION_BREAK.split(text)]


def fingerprint_of(text: str) -> str:
    """The root (32 hexadecimal digits), then sections by ``/``, paragraphs by ``.`` and passages of 8 digits.

    The root is the digest of the whole text's length and its sections' digests,
    each made of its paragraphs' and these of their full text.
    """
    sections = [_digest([hashlib.blake2b(p.encode(), digest_size=16).digest() for p in s.split("\n")]) for s in SECTION_BREAK.split(text)]
    breaks = "\0".join(SECTION_BREAK.findall(text)).encode()
    root = _digest([len(text).to_bytes(8, "big"), _digest([breaks]), *sections])
    return root.hex() + ":" + "/".join(".".join("".join(p) for p in s) for s in tree(text))


def _leaves(fingerprint: str) -> list[str]:
    return [p[i:i + 8] for p in re.split(r"[/.]", fingerprint.partition(":")[2]) for i in range(0, len(p), 8)]


def likeness_of(a: str, b: str) -> float:
    """Share of passages that two fingerprints have in common, from 0 to 1."""
    if a[:32] == b[:32]:
        return 1.0
    left, right = Counter(_leaves(a)), Counter(_leaves(b))
    return min(2 * (left & right).total() / (left.total() + right.total()), 1 - 1e-9)


def edited_paragraphs_of(a: str, b: str) -> list[int]:
    """Numbers, from 0, of the paragraphs of ``b`` that ``a`` does not have; whole sections are skipped if equal."""
    if a[:32] == b[:32]:
        return []
    sections, out, at = Counter(a[33:].split("/")), [], 0
    paragraphs = Counter(re.split(r"[/.]", a[33:]))
    for section in b[33:].split("/"):
        parts = section.split(".")
        if not sections[section]:
            out += [at + i for i, p in enumerate(parts) if not paragraphs[p]]
        at += len(parts)
    return out


def fingerprint(text: Column) -> Column:
    """Merkle fingerprint of a text column; a null text counts as empty."""
    @F.pandas_udf("string")
    def merkle(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t) for t in texts.fillna("")], dtype="str")

    return merkle(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprint columns; null if either is."""
    @F.pandas_udf("double")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(x) or pd.isna(y) else likeness_of(x, y) for x, y in zip(left, right)], dtype="float64")

    return alike(a, b)


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Paragraphs of the second fingerprint's document that the first one's lacks; null if either is."""
    @F.pandas_udf("array<int>")
    def edited(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(x) or pd.isna(y) else edited_paragraphs_of(x, y) for x, y in zip(left, right)], dtype="object")

    return edited(a, b)


def compared(text: Column, *others: Column) -> Column:
    """Fingerprints of a text and of others, with the others' likeness to it, in one pass.

    Returns struct<fingerprint, others: array<struct<fingerprint, likeness>>>.
    Null texts count as empty. A text that comes up again in one of the next
    rows, as in sorted neighbours, is fingerprinted once.
    """
    @F.pandas_udf("fingerprint string, others array<struct<fingerprint string, likeness double>>")
    def merkle(texts: pd.Series, *more: pd.Series) -> pd.DataFrame:
        known, rows = lru_cache(4)(fingerprint_of), []
        for first, *rest in zip(texts, *more):
            own = known("" if pd.isna(first) else first)
            found = [known("" if pd.isna(t) else t) for t in rest]
            rows.append((own, [{"fingerprint": f, "likeness": likeness_of(own, f)} for f in found]))
        return pd.DataFrame(rows, columns=["fingerprint", "others"], dtype=object)

    return merkle(text, *others)
