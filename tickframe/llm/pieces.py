"""SentencePiece encoding by a Viterbi search that an Aho-Corasick automaton drives.

The automaton holds all pieces of the vocabulary. One pass over a word meets, at every
position, all pieces that end there, by following output links; each offers a way to that
position from where it starts, and the best is kept. Pieces never run from a word into the
next, so words are searched one by one, each distinct word once in a task.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import Words, gathered, hashes, slices
from tickframe.llm.word_ids import WordIds

_SPACE = "▁"
#: Texts decoded and passed on at a time, which bounds the memory that their bytes take.
_DECODED_ROWS = 256
#: Distinct words that a worker remembers; they are cheap to cut anew, so few are kept.
_KNOWN_WORDS = 1 << 19


class Vocabulary:
    """Pieces of a SentencePiece model, with the ways to encode words and decode ids.

    Unigram models state log-probabilities. BPE models state the ranks of their merges instead,
    0, -1, -2 and so on; a rank r then counts as the log-probability -ln(r + 2), by Zipf's law.
    Characters that are in no piece become their UTF-8 bytes.
    """

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        scores = [model.get_score(i) for i in range(size)]
        ranked = all(score == int(score) for score in scores)
        self.automaton = ahocorasick.Automaton()
        self.byte_ids = np.zeros(256, np.int32)
        worst = 0.0
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                score = -math.log(2 - scores[i]) if ranked else scores[i]
                worst = min(worst, score)
                self.automaton.add_word(piece, (len(piece), i, score))
        self.automaton.make_automaton()
        self.byte_score = worst - 10

    def encode(self, word: str) -> list[int]:
        """The ids of the best way to cut ``word`` into pieces; of equal ways the one with the longest last piece."""
        # A mark that stands for a space in pieces is no space in a text: no piece may match it.
        shown = word.replace(_SPACE, "\0").replace(" ", _SPACE)
        best, came = [0.0] * (len(word) + 1), [(0, -1)] * (len(word) + 1)
        reached = 0
        for end, (length, piece, score) in self.automaton.iter(shown):
            while reached <= end:
                best[reached + 1], came[reached + 1] = best[reached] + self.byte_score, (reached, -1)
                reached += 1
            start = end + 1 - length
            if best[start] + score > best[end + 1]:
                best[end + 1], came[end + 1] = best[start] + score, (start, piece)
        while reached < len(word):
            came[reached + 1] = (reached, -1)
            reached += 1
        ids: list[int] = []
        at = len(word)
        while at:
            start, piece = came[at]
            ids += [piece] if piece >= 0 else self.byte_ids[list(word[start:at].encode())].tolist()[::-1]
            at = start
        return ids[::-1]


def piece_bytes(model_file: str) -> list[bytes]:
    """What each id stands for in a text; ids that mark something else stand for nothing."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    found = []
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        marks = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        text = bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(_SPACE, " ").encode()
        found.append(b"" if marks else text)
    return found


def _chunks(texts) -> Words:
    """Cut texts before runs of spaces and around line ends, so that every byte is in one chunk."""
    data = texts.data
    before = np.concatenate([[0], data[:-1]]) if len(data) else data
    first = ((data == 32) & (before != 32)) | (data == 10) | (before == 10)
    cuts = texts.offsets[:-1]
    first[cuts[cuts < len(data)]] = True
    start = np.flatnonzero(first)
    return Words(start, np.append(start[1:], len(data)) if len(start) else start, np.searchsorted(start, texts.offsets))


@functools.lru_cache(maxsize=1)
def _known_words(model_file: str) -> WordIds:
    """Words cut into pieces, shared by all tasks of a Python worker."""
    vocabulary = Vocabulary(model_file)
    return WordIds(lambda words: [vocabulary.encode(word) for word in words], _KNOWN_WORDS)


def _encoded(model_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known_words(model_file)
        for batch in batches:
            for texts in slices(batch.column("text")):
                found = _chunks(texts)
                ids, bounds = known.of(texts.data, found.start, found.end, hashes(texts, found, fold=False))
                offsets = pa.array(bounds[found.rows].astype(np.int32))
                rest = batch.slice(texts.first, len(texts)).drop_columns("text")
                column = pa.ListArray.from_arrays(offsets, pa.array(ids))
                yield pa.RecordBatch.from_arrays([*rest.columns, column], [*rest.schema.names, "piece_ids"])

    return run


def _decoded(model_file: str, column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_bytes(model_file)
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        flat = np.frombuffer(b"".join(pieces), np.uint8)
        for batch in batches:
            lists = batch.column(column).fill_null([])
            cut = lists.offsets.to_numpy()
            ids = lists.values.to_numpy()
            for row in range(0, len(lists), _DECODED_ROWS):
                own = cut[row : row + _DECODED_ROWS + 1]
                data, ends = gathered(flat, bounds, ids[own[0] : own[-1]])
                data, ends = data.tobytes(), ends[own - own[0]]
                texts = [data[a:b].decode(errors="replace")[1:] for a, b in zip(ends[:-1], ends[1:], strict=True)]
                rest = batch.slice(row, _DECODED_ROWS)
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(texts, pa.string())], [*rest.schema.names, "decoded"])

    return run


def _marked(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` as it is encoded, and without columns to be made anew."""
    rest = [F.col(c) for c in docs.columns if c not in ("text", "piece_ids")]
    # As its authors define the format, a space goes before the text.
    return docs.select(*rest, F.concat(F.lit(" "), F.coalesce("text", F.lit(""))).alias("text"))


def encoded(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``piece_ids``, the SentencePiece ids of ``text``, in place of ``text``.

    ``model_file`` must be readable on every executor. A null or empty text has the ids of a
    lone space, which every text starts with, so that all rows decode; a null text reads back as
    empty. A column ``piece_ids`` that ``docs`` has is replaced.
    """
    marked = _marked(docs)
    schema = marked.drop("text").withColumn("piece_ids", F.lit(None).cast("array<int>")).schema
    return marked.mapInArrow(_encoded(model_file), schema)


def decoded(ids: DataFrame, model_file: str, column: str = "piece_ids") -> DataFrame:
    """``ids`` with ``decoded``, the text that the ids in ``column`` stand for; null ids give an empty text."""
    ids = ids.drop("decoded")
    return ids.mapInArrow(_decoded(model_file, column), ids.withColumn("decoded", F.lit("").cast("string")).schema)


def encoded_and_decoded(docs: DataFrame, model_file: str) -> DataFrame:
    """What ``decoded`` gives for ``encoded`` texts, in one pass.

    A task then needs one Python worker rather than two at a time, and ids do not travel
    between them.
    """
    marked = _marked(docs.drop("decoded"))
    ids, text = F.lit(None).cast("array<int>"), F.lit("").cast("string")
    schema = marked.drop("text").withColumn("piece_ids", ids).withColumn("decoded", text).schema
    encode, decode = _encoded(model_file), _decoded(model_file, "piece_ids")
    return marked.mapInArrow(lambda batches: decode(encode(batches)), schema)
