"""Tell the language of texts from pieces of words, summed over all ways to cut a word.

Every language has a probability for each piece of one fixed vocabulary. A word can
be cut into pieces in many ways; its probability in a language is the sum over all
of them, which a forward pass over the word's bytes adds up.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grimoire.llm.textarrays import LETTER_BYTES, Block, blocks, byte_set, mix, powers, span_hashes

#: So many documents of each language, about, are drawn by hash to learn from.
SAMPLE_DOCS = 2_000
#: Passes over the sample's words that improve the pieces' probabilities.
PASSES = 3
#: Every piece counts as seen this often more than it was, in every language.
SMOOTHING = 0.1
LONGEST_PIECE = 12
#: Longer runs of letters are cut into words of this many bytes.
LONGEST_WORD = 32
UNKNOWN = "und"
#: So many sums of a lattice are held at once (32 MB).
LATTICE_NUMBERS = 1 << 22
#: A task remembers words with this many scores together (16 MB).
KEPT_SCORES = 1 << 21
_SEEN_BITS = 20

_LETTERS = LETTER_BYTES & ~byte_set(b"0123456789")


def letter_pieces(vocabulary: Iterable[str]) -> list[bytes]:
    """The different pieces of a rank file's lines (a base64 token and its rank) that are made of letters, in lower case.

    A piece that begins with a blank stands at the start of a word only. All single
    bytes are added, so that every word can be cut into pieces.
    """
    tokens = (base64.b64decode(line.split()[0]) for line in vocabulary if line.strip())
    pieces = {token.lower() for token in tokens if 0 < len(token) <= LONGEST_PIECE and _LETTERS[list(token.lstrip(b" "))].all()}
    pieces |= {bytes([byte]) for byte in np.flatnonzero(_LETTERS)} | {b" "}
    return sorted(piece for piece in pieces if piece.rfind(b" ") <= 0)


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words, long runs cut."""
    sizes = block.ends - block.starts
    parts = -(-sizes // LONGEST_WORD)
    first = np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(block.starts, parts) + (np.arange(parts.sum()) - first) * LONGEST_WORD
    return starts, np.minimum(starts + LONGEST_WORD, np.repeat(block.ends, parts))


@dataclass
class PieceTable:
    """The vocabulary by hash, to look up many spans of bytes at once."""

    hashes: np.ndarray
    numbers: np.ndarray
    seen: np.ndarray

    @classmethod
    def build(cls, pieces: list[bytes]) -> PieceTable:
        ends = np.cumsum([len(piece) for piece in pieces])
        hashes = span_hashes(np.frombuffer(b"".join(pieces), dtype=np.uint8), np.append(0, ends[:-1]), ends)
        numbers = np.argsort(hashes)
        seen = np.zeros(1 << _SEEN_BITS, dtype=bool)
        seen[hashes >> np.uint64(64 - _SEEN_BITS)] = True
        return cls(hashes[numbers], numbers, seen)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are those of pieces, and of which ones; a bit table rules most others out."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _SEEN_BITS)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        right = self.hashes[place] == hashes[at]
        return at[right], self.numbers[place[right]]


class Lattice:
    """All ways to cut some words, with a blank before each, into pieces.

    Every border between two bytes of a word has a number. An edge is a piece that
    leads from the border ``starts`` to ``ends``; ``steps`` are groups of edges in
    which no two end at the same border, in the order in which words are read.
    """

    def __init__(self, words: list[bytes], table: PieceTable):
        sizes = np.array([len(word) + 1 for word in words], dtype=np.int64)
        self.last = np.cumsum(sizes + 1) - 1
        self.first = self.last - sizes
        data = np.frombuffer(b"".join(b" " + word + b"\0" for word in words), dtype=np.uint8)
        offsets = np.arange(len(data)) - np.repeat(self.first, sizes + 1)
        room = np.repeat(sizes, sizes + 1) - offsets
        found = []
        for size, hashes in enumerate(_run_hashes(data, LONGEST_PIECE), 1):
            starts, pieces = table.find(hashes)
            inside = room[starts] >= size
            found.append((starts[inside], np.full(inside.sum(), size), pieces[inside]))
        starts, lengths, pieces = map(np.concatenate, zip(*found, strict=True))
        step = (offsets[starts] + lengths) * (LONGEST_PIECE + 1) + lengths
        order = np.argsort(step, kind="stable")
        self.starts, self.ends, self.pieces = starts[order], (starts + lengths)[order], pieces[order]
        borders = np.append(np.flatnonzero(np.diff(step[order], prepend=-1)), len(order))
        self.steps = [slice(a, b) for a, b in zip(borders[:-1], borders[1:], strict=True)]
        self.size = len(data)

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Per border and language, the sum over all ways to cut the word up to there, by ``chances[piece, language]``."""
        sums = np.zeros((self.size, chances.shape[1]))
        sums[self.first] = 1
        for step in self.steps:
            sums[self.ends[step]] += sums[self.starts[step]] * chances[self.pieces[step]]
        return sums

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all ways to cut the words by their probability.

        ``counts[word, language]`` says how often each word occurs.
        """
        ahead, behind = self.forward(chances), np.zeros((self.size, chances.shape[1]))
        behind[self.last] = counts / ahead[self.last]
        for step in reversed(self.steps):
            np.add.at(behind, self.starts[step], behind[self.ends[step]] * chances[self.pieces[step]])
        used = ahead[self.starts] * chances[self.pieces] * behind[self.ends]
        return np.stack([np.bincount(self.pieces, column, len(chances)) for column in used.T], axis=1)


def _run_hashes(data: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For each length up to ``longest``, the hashes of all runs of so many bytes, as ``span_hashes`` has them."""
    ahead, back = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * ahead[:-1], out=sums[1:])
    for size in range(1, longest + 1):
        yield mix((sums[size:] - sums[:-size]) * back[: max(len(sums) - size, 0)])


def _portions(words: list[bytes], languages: int) -> Iterator[slice]:
    """Slices of the words whose lattices stay small, however many languages there are."""
    ends = np.cumsum([len(word) + 2 for word in words])
    most = max(LATTICE_NUMBERS // max(languages, 1), LONGEST_WORD + 2)
    first = 0
    while first < len(words):
        last = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + most, side="right"))
        yield slice(first, last)
        first = last


@dataclass
class LanguageModel:
    """The probability of every piece in every language: ``chances[piece, language]``."""

    languages: list[str]
    table: PieceTable
    chances: np.ndarray

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word in each language."""
        scores = np.zeros((len(words), len(self.languages)))
        for portion in _portions(words, len(self.languages)):
            lattice = Lattice(words[portion], self.table)
            scores[portion] = np.log(lattice.forward(self.chances)[lattice.last])
        return scores


class WordScores:
    """The scores of the words met so far, forgotten before they take much memory."""

    def __init__(self, model: LanguageModel):
        self.model, self.most = model, KEPT_SCORES // max(len(model.languages), 1)
        self.places: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self.places) + len(words) > self.most:
            self.places, self.scores = {}, self.scores[:0]
        new = [word for word in words if word not in self.places]
        self.places.update(zip(new, range(len(self.scores), len(self.scores) + len(new)), strict=True))
        self.scores = np.concatenate([self.scores, self.model.word_scores(new)])
        return self.scores[[self.places[word] for word in words]]


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.fill_null(texts, ""))


def _different_words(block: Block) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different words of a block, which of them stands at each place, and every place's first byte."""
    starts, ends = _words(block)
    _, first, same = np.unique(span_hashes(block.data, starts, ends), return_index=True, return_inverse=True)
    return [block.data[starts[at] : ends[at]].tobytes() for at in first], same, starts


def _sample_words(docs: DataFrame, sample_docs: int) -> DataFrame:
    """``(lang, word, n)`` of about ``sample_docs`` documents per language, drawn by a hash of id and text."""
    known = docs.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("docs"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) * F.col("docs") < F.lit(sample_docs * (1 << 30))
    drawn = known.join(F.broadcast(sizes), "lang").where(draw).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lower, langs = _lower(batch.column("text")), batch.column("lang").dictionary_encode()
            for first, last, block in blocks(lower, _LETTERS):
                words, same, starts = _different_words(block)
                lang = langs.indices.to_numpy()[first:last][np.searchsorted(block.text_bounds, starts, side="right") - 1]
                pairs, n = np.unique(lang.astype(np.int64) * len(words) + same, return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    langs.dictionary.take(pa.array(pairs // max(len(words), 1))),
                    pa.array([words[at % len(words)] for at in pairs], pa.binary()), pa.array(n, pa.int64()),
                ], ["lang", "word", "n"])

    return drawn.mapInArrow(count, "lang string, word binary, n long").groupBy("word", "lang").agg(F.sum("n").alias("n"))


def train_languages(docs: DataFrame, pieces: list[bytes], sample_docs: int = SAMPLE_DOCS, passes: int = PASSES) -> LanguageModel:
    """Learn every language's piece probabilities from ``docs(doc_id, text, lang)`` by expectation maximisation.

    Each pass cuts the sample's words in all ways by the last probabilities, in
    Spark tasks, and counts the pieces; the driver gets one number per piece and
    language. Rows without a text or language teach nothing.
    """
    table = PieceTable.build(pieces)
    counted = _sample_words(docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")), sample_docs)
    counted = counted.checkpoint()
    languages = sorted(row.lang for row in counted.select("lang").distinct().collect())
    chances = np.full((len(pieces), len(languages)), 1 / len(pieces))
    for _ in range(passes if languages else 0):

        def count(batches: Iterator[pa.RecordBatch], chances: np.ndarray = chances) -> Iterator[pa.RecordBatch]:
            used = np.zeros_like(chances)
            for batch in batches:
                words = batch.column("word").dictionary_encode()
                counts = np.zeros((len(words.dictionary), len(languages)))
                at = np.searchsorted(languages, batch.column("lang").to_pylist())
                np.add.at(counts, (words.indices.to_numpy(), at), batch.column("n").to_numpy())
                words = words.dictionary.to_pylist()
                for portion in _portions(words, len(languages)):
                    used += Lattice(words[portion], table).expected(chances, counts[portion])
            piece, lang = np.nonzero(used)
            yield pa.RecordBatch.from_pydict({"piece": piece, "lang": lang, "n": used[piece, lang]})

        used = np.full_like(chances, SMOOTHING)
        for piece, lang, n in counted.mapInArrow(count, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n")).collect():
            used[piece, lang] += n
        chances = used / used.sum(axis=0)
    return LanguageModel(languages, table, chances)


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for a null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The likeliest language of each of ``docs(doc_id, text)``: ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the language's probability if all learnt ones are equally common.
    Whole texts are read. A text that is null or has no letter, and any text if no
    language was learnt, is ``und`` with score 0. Rows that repeat are each judged;
    other columns are not read, whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names, scores = np.array([*model.languages, UNKNOWN], dtype=object), WordScores(model)
        for batch in batches:
            for first, last, block in blocks(_lower(batch.column("text")), _LETTERS):
                words, same, starts = _different_words(block)
                sums = np.zeros((len(starts) + 1, len(model.languages)))
                np.cumsum(scores.of(words)[same], axis=0, out=sums[1:])
                bounds = np.searchsorted(starts, block.text_bounds)
                logs = sums[bounds[1:]] - sums[bounds[:-1]]
                best = logs.argmax(axis=1)
                score = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                known = batch.column("known").slice(first, last - first).to_numpy(zero_copy_only=False).astype(bool)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, last - first),
                    pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(np.where(known, score, 0.0)),
                ], ["doc_id", "lang_pred", "score"])

    text = F.col("text").cast("string")
    rows = docs.select("doc_id", text.alias("text"), has_letter(text).alias("known"))
    schema = rows.select("doc_id", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    if not model.languages:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(judge, schema)
