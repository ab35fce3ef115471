"""Byte-pair encoding by longest matches with backtracking, in time linear in a word's length.

Merging pairs in the order of their ranks has one result, and a row of tokens is that result
exactly if each two neighbours in it are: if merging the bytes of both gives these two again. So
a word is cut from the front: an Aho-Corasick automaton over all tokens finds the longest one at
each place, which stands if it is compatible with the token before it. Else a shorter one is
tried, and where none is left, the token before gives way. A place from which there is no way on
is never entered again.

Decoding looks up each id's bytes in one table by their offsets.
"""

from __future__ import annotations

import functools
import itertools
import json
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickframe.llm.arrays import gathered, slices

#: How byte-level vocabularies cut a text into words, which no token crosses.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters outside blocks where all Unicode versions agree on what is a letter or a number.
_UNSETTLED = regex.compile(r"[^\x00-\u0557\u2000-\u2070\u20A0-\u20BF\u3000-\u30FF\u4E00-\u9FEF\uAC00-\uD7A3]")
#: Words that a Python worker remembers, about 200 bytes each; beyond that it starts afresh.
_KNOWN_WORDS = 1 << 19
#: Pairs of tokens whose compatibility is remembered.
_KNOWN_PAIRS = 1 << 20


def _byte_signs() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Bytes that print as Latin-1 characters stand for themselves; the others have the characters
    from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Tokens and merges of a byte-level BPE vocabulary file (``tokenizer.json``)."""

    def __init__(self, file: str) -> None:
        described = json.loads(Path(file).read_text(encoding="utf-8"))
        model, signs = described["model"], _byte_signs()
        ids = model["vocab"]
        special = {token["content"]: token["id"] for token in described["added_tokens"]}
        self.special = special
        self.text = {i: bytes(signs[c] for c in token) for token, i in ids.items()}
        self.text |= {i: token.encode() for token, i in special.items()}
        #: The rank of each merge, and for each merged token its two parts.
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = ids[left], ids[right]
            self.rank[pair] = rank
            self.parts.setdefault(ids[left + right], pair)
        self.compatible = functools.lru_cache(_KNOWN_PAIRS)(self._compatible)
        self.length = {i: len(self.text[i]) for i in ids.values()}
        self._index([i for i in ids.values() if i not in special.values()])

    def _index(self, ids: list[int]) -> None:
        """Fill the automaton, and find the next shorter token at the start of each."""
        made: set[int] = set()  # tokens that merging their bytes gives
        self.automaton = ahocorasick.Automaton()
        self.shorter: dict[int, int | None] = {}
        of_text: dict[bytes, int] = {}
        for i in sorted(ids, key=self.length.__getitem__):
            if i in self.parts:
                left, right = self.parts[i]
                if not (left in made and right in made and self._compatible(left, right, self.rank[left, right])):
                    continue
            made.add(i)
            text = self.text[i]
            of_text[text] = i
            starts = (of_text.get(text[:n]) for n in range(len(text) - 1, 0, -1))
            self.shorter[i] = next((s for s in starts if s is not None), None)
            self.automaton.add_word(text.decode("latin-1"), (len(text), i))
        self.automaton.make_automaton()

    def _edge(self, token: int, side: int, until: float) -> Iterator[tuple[int, float]]:
        """What stands at one edge of a token while it is merged, each with the rank at which it is used up."""
        yield token, until
        while token in self.parts:
            until = self.rank[self.parts[token]]
            token = self.parts[token][side]
            yield token, until

    def _compatible(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether merging the bytes of both tokens, up to rank ``until``, keeps them apart.

        They join if a pair across the border has a merge that comes before either of its two is
        used up inside its token. Of equal merges the one further left comes first.
        """
        across = list(self._edge(right, 0, until))
        for a, a_until in self._edge(left, 1, until):
            for b, b_until in across:
                rank = self.rank.get((a, b))
                if rank is not None and rank < until and rank < a_until and rank <= b_until:
                    return False
        return True

    def encode(self, word: bytes) -> list[int]:
        """The ids that merging gives for the bytes of one word."""
        longest: list[int | None] = [None] * len(word)
        for end, (length, token) in self.automaton.iter(word.decode("latin-1")):
            longest[end + 1 - length] = token  # longer ones end later
        found: list[int] = []
        closed = bytearray(len(word) + 1)
        at, token = 0, longest[0] if word else None
        while at < len(word):
            while token is not None and (
                closed[at + self.length[token]] or (found and not self.compatible(found[-1], token))
            ):
                token = self.shorter[token]
            if token is None:
                if not found:
                    raise ValueError("the vocabulary lacks single bytes")
                closed[at] = 1
                token = found.pop()
                at -= self.length[token]
            else:
                found.append(token)
                at += self.length[token]
                token = longest[at] if at < len(word) else None
        return found


class _Known(dict):
    """The ids of each word met so far."""

    def __init__(self, pairs: BytePairs) -> None:
        self.pairs = pairs

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        ids = self[word] = tuple(self.pairs.encode(word.encode()))
        return ids


class Codec:
    """Encodes whole texts and decodes ids with one vocabulary file."""

    def __init__(self, file: str) -> None:
        pairs = BytePairs(file)
        self.known = _Known(pairs)
        self.special = pairs.special
        self.marks = regex.compile("|".join(map(regex.escape, pairs.special))) if pairs.special else None
        self.cut = Tokenizer.from_file(file).pre_tokenizer.pre_tokenize_str
        texts = [pairs.text.get(i, b"") for i in range(max(pairs.text) + 1)]
        # One more entry, without bytes, for ids that the vocabulary lacks.
        self.bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts]), [sum(map(len, texts))]])
        self.flat = np.frombuffer(b"".join(texts), np.uint8)

    def _words(self, text: str) -> list[str]:
        if text.isascii() or not _UNSETTLED.search(text):
            return WORD.findall(text)
        return [text[start:end] for _, (start, end) in self.cut(text)]

    def _plain(self, text: str) -> np.ndarray:
        found = map(self.known.__getitem__, self._words(text))
        return np.fromiter(itertools.chain.from_iterable(found), np.int32)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; where it spells a special token, that token's id."""
        if not self.marks or not self.marks.search(text):
            return self._plain(text)
        ids, at = [], 0
        for mark in self.marks.finditer(text):
            ids += [self._plain(text[at : mark.start()]), np.array([self.special[mark[0]]], np.int32)]
            at = mark.end()
        return np.concatenate([*ids, self._plain(text[at:])])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of consecutive runs of ids, each from one of ``ends`` to the next."""
        last = len(self.bounds) - 2
        data, places = gathered(self.flat, self.bounds, np.where((ids >= 0) & (ids < last), ids, last))
        data, places = data.tobytes(), places[ends]
        return [data[a:b].decode(errors="replace") for a, b in itertools.pairwise(places.tolist())]


@functools.lru_cache(maxsize=1)
def _codec(file: str) -> Codec:
    """One codec for all tasks of a Python worker."""
    return Codec(file)


def _encoded(file: str, decode: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(file)
        for batch in batches:
            for part in slices(batch.column("text")):
                own = batch.slice(part.first, len(part))
                ids = [codec.encode(text or "") for text in own.column("text").to_pylist()]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
                flat = np.concatenate(ids)
                rest = own.drop_columns("text")
                made = [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))]
                if decode:
                    made.append(pa.array(codec.decode(flat, ends), pa.string()))
                names = ["token_ids", "decoded"][: len(made)]
                yield pa.RecordBatch.from_arrays([*rest.columns, *made], [*rest.schema.names, *names])

    return run


def _decoded(file: str, column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(file)
        for batch in batches:
            lists = batch.column(column).fill_null([])
            texts = codec.decode(lists.values.fill_null(-1).to_numpy(), lists.offsets.to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return run


def encoded(docs: DataFrame, file: str, decode: bool = False) -> DataFrame:
    """``docs`` with ``token_ids``, the byte-pair ids of ``text``, in place of ``text``.

    With ``decode`` also ``decoded``, the text that the ids stand for, in the same pass over the
    texts. ``file`` must be readable on every executor. A null or empty text has no ids and
    decodes as empty; a very long text is a slice of its own, and its words are bounded only by
    its length, in which encoding is linear. Rows are taken one by one, so repeated ones give
    repeated results. Columns ``token_ids`` and ``decoded`` that ``docs`` has are replaced.
    """
    rest = docs.drop("token_ids", *(["decoded"] if decode else []))
    schema = rest.drop("text").withColumn("token_ids", F.lit(None).cast("array<int>"))
    if decode:
        schema = schema.withColumn("decoded", F.lit(None).cast("string"))
    return rest.mapInArrow(_encoded(file, decode), schema.schema)


def decoded(ids: DataFrame, file: str, column: str = "token_ids") -> DataFrame:
    """``ids`` with ``decoded``, the text that the ids in ``column`` stand for.

    Null lists give an empty text; null ids and ids that the vocabulary lacks stand for nothing.
    """
    ids = ids.drop("decoded")
    return ids.mapInArrow(_decoded(file, column), ids.withColumn("decoded", F.lit(None).cast("string")).schema)
