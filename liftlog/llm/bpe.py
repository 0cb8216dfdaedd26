"""Byte-pair encoding of whole documents by a depth-first walk over a trie of words.

A token sequence is what byte-pair merging makes of a string exactly when
merging leaves each pair of neighbouring tokens as it is. So the encoding of a
prefix is known from its last token and the encoding before that token. Words
of a batch are inserted into a trie, and a depth-first walk hands each node's
last token on to its children: a prefix that many words share is encoded once.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_END = "</w>"
#: Words remembered by a Python worker; the half not used for longest is forgotten.
REMEMBERED_WORDS = 150_000
#: Pairs of neighbouring tokens remembered before a worker starts anew.
REMEMBERED_PAIRS = 80_000
#: Letters from which all prefixes of a word are encoded in turn.
LONG_WORD = 200
#: Characters of text whose new words share a trie.
TRIE_CHARS = 500_000
#: Up to here the splitting pattern below agrees with the tokenizers library's own.
LAST_PLAIN = 0x24F


def _class(kind: str) -> str:
    return "".join(re.escape(chr(c)) for c in range(LAST_PLAIN + 1) if unicodedata.category(chr(c))[0] == kind)


# The vocabulary's own splitting rule, spelled out for characters up to LAST_PLAIN.
WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_class('L')}]+|[{_class('N')}]|[^\s{_class('L')}{_class('N')}]+")
# En and em dashes, quotes, ellipsis and the euro sign are plain punctuation too.
NOT_PLAIN = re.compile(rf"[^\x00-\x1b\x20-{chr(LAST_PLAIN)}–—‘’“”…€]")

PRINTABLE = re.compile("[!-~]+").fullmatch


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class TrieEncoder:
    """Encodes words with the vocabulary and merges of a tokenizers JSON file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        self.ids: dict[str, int] = parts["model"]["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.longest = max(len(t.removesuffix(WORD_END)) for t in self.ids)
        self.letters = {b: x for b, x in enumerate(byte_letters())}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.library = Tokenizer.from_file(path)
        self.packed = {t: i.to_bytes(4, "little") for t, i in self.ids.items()}
        self.edges: dict[str, tuple[list, list] | None] = {}
        self.stable: dict[tuple[str, str], bool] = {}
        self.packed |= {t: i.to_bytes(4, "little") for t, i in self.special.items()}
        self.known: dict[str, bytes] = {t: self.packed[t] for t in self.special}
        self.older: dict[str, bytes] = {}  # words known before, of which those that come again are kept

    def merged(self, symbols: list[str], size: int = 1) -> list[str]:
        """Plain byte-pair merging down to ``size`` symbols: the earliest rule first, from left to right."""
        while len(symbols) > size:
            pairs = [self.ranks.get(p, sys.maxsize) for p in zip(symbols, symbols[1:])]
            best = min(pairs)
            if best == sys.maxsize:
                break
            at = pairs.index(best)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _symbols(self, token: str) -> list[str]:
        if token.endswith(WORD_END):
            letters = list(token.removesuffix(WORD_END))
            return [*letters[:-1], letters[-1] + WORD_END]
        return list(token)

    def _edges(self, token: str) -> tuple[list, list] | None:
        """The parts at either end of a token, each with the rule that merges it into the next larger one.

        None if merging does not make the token from its own letters.
        """
        if token not in self.edges:
            symbols = self._symbols(token)
            symbols = self.merged(symbols, min(2, len(symbols)))
            rule = self.ranks.get(tuple(symbols))
            if len(symbols) == 1:
                edges = [(token, sys.maxsize)], [(token, sys.maxsize)]
            elif rule is None or not (left := self._edges(symbols[0])) or not (right := self._edges(symbols[1])):
                edges = None
            else:
                edges = tuple([(token, sys.maxsize), (half[0][0], rule), *half[1:]] for half in (left[0], right[1]))
            self.edges[token] = edges
        return self.edges[token]

    def _holds(self, before: str, token: str) -> bool:
        """Whether merging leaves the two tokens as they are (before: empty at the start of a word).

        It does unless a rule joins parts on both sides of their border before
        either is merged into its own token; of equal rules the left one goes first.
        """
        left, right = self._edges(before) if before else ([], []), self._edges(token)
        holds = bool(right) and not any(
            (rule := self.ranks.get((a, b))) is not None and rule < until_a and rule <= until_b
            for a, until_a in left[1] for b, until_b in right[0])
        self.stable[before, token] = holds
        return holds

    def _last_token(self, text: str, size: int, last: list[str | None]) -> str:
        """The last token of ``text``, which has ``size`` letters and may have an end mark.

        ``last`` has that of shorter prefixes, as far as they were needed yet:
        most prefixes of a word end where no token does.
        """
        ids, stable = self.ids, self.stable
        for start in range(max(0, size - self.longest), size):
            if (token := text[start:]) in ids:
                if (before := last[start]) is None:
                    before = last[start] = self._last_token(text[:start], start, last)
                if (holds := stable.get((before, token))) is None:
                    holds = self._holds(before, token)
                if holds:
                    return token
        raise ValueError(f"no encoding for {text!r}")

    def learn(self, words: Iterable[str]) -> None:
        """Encode words into ``known``, as little-endian 32-bit ids.

        Sorting puts the words in the trie's depth-first order: the walk from
        one word to the next goes up to their common prefix, whose last tokens
        stay in ``last``, and down along the new letters.
        """
        last, before, packed = [""], "", self.packed
        spelled = [(w if PRINTABLE(w) else "".join(map(self.letters.__getitem__, w.encode())), w) for w in words]
        for text, word in sorted(spelled):
            depth = 0
            for a, b in zip(text, before):
                if a != b:
                    break
                depth += 1
            last[depth + 1:] = [None] * (len(text) - depth)
            if len(text) > LONG_WORD:  # from the front, so that no prefix asks for many others
                for size in range(depth + 1, len(text)):
                    last[size] = self._last_token(text[:size], size, last)
            token = self._last_token(text + WORD_END, len(text), last)
            tokens, at = [packed[token]], len(text) + len(WORD_END) - len(token)
            while at:
                if (token := last[at]) is None:
                    token = last[at] = self._last_token(text[:at], at, last)
                tokens.append(packed[token])
                at -= len(token)
            tokens.reverse()
            self.known[word] = b"".join(tokens)
            before = text

    def words(self, text: str) -> list[str]:
        lower = text.lower()  # which can leave the plain characters
        if NOT_PLAIN.search(text) or NOT_PLAIN.search(lower):  # by the library itself, whose character tables may be of another year
            normal = self.library.normalizer.normalize_str(text)
            spans = self.library.pre_tokenizer.pre_tokenize_str(normal)
            return [normal[a:b] for _, (a, b) in spans]
        return WORDS.findall(lower)

    def encode_batch(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers.

        Texts are taken a few at a time, so that the trie of their new words has
        many prefixes in common and their words still fit in memory.
        """
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size >= TRIE_CHARS:
                yield from self._encode_some(waiting)
                waiting, size = [], 0
        yield from self._encode_some(waiting)

    def _encode_some(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > REMEMBERED_WORDS // 2:
            self.known, self.older = {t: self.packed[t] for t in self.special}, self.known
        if len(self.stable) > REMEMBERED_PAIRS:
            self.stable = {}
        split = [self.split_special.split(t) if self.split_special and "<|" in t else [t] for t in texts]
        found = [[[p] if p in self.special else self.words(p) for p in parts] for parts in split]
        new = set()
        for part in chain.from_iterable(found):
            new.update(part)
        new.difference_update(self.known)
        again = new.intersection(self.older)
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        self.learn(new - again)
        for parts in found:
            yield b"".join(map(self.known.__getitem__, chain.from_iterable(parts)))


_encoders: dict[str, TrieEncoder] = {}


def encoder(path: str) -> TrieEncoder:
    """One encoder for each vocabulary and Python worker."""
    if path not in _encoders:
        _encoders[path] = TrieEncoder(path)
    return _encoders[path]


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids of a text column as array<int>; a null text counts as empty.

    ``vocabulary`` is the path, on every worker, of a tokenizers JSON file with
    a byte-level model that marks word ends. No special tokens are added; their
    strings inside a text become their ids.
    """
    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(x, "<i4") for x in encoder(vocabulary).encode_batch(texts.fillna(""))], dtype=object)

    return ids(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The vocabulary's strings for an array of ids, joined by single spaces; null counts as empty."""
    @F.pandas_udf("string")
    def text(batch: pd.Series) -> pd.Series:
        used = encoder(vocabulary)
        if not hasattr(used, "names"):
            names = {i: t for t, i in [*used.ids.items(), *used.special.items()]}
            used.names = np.array([names.get(i, "") for i in range(max(names) + 1)], dtype=object)
        return pd.Series([" ".join(used.names[x]) if len(x) else "" for x in batch], dtype=object)

    # Apart from what makes the ids: Spark would chain the two functions and encode every text again.
    return text(F.coalesce(ids, F.array().cast("array<int>")))
