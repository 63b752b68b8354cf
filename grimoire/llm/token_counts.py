"""Count greedy longest-match tokens in linear time, without making the tokens."""

from __future__ import annotations

import base64
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grimoire.llm.names import unpacked
from grimoire.llm.textarrays import Block, per_block, span_hashes


def read_ranks(lines: Iterable[str]) -> list[bytes]:
    """The tokens of a rank file: a base64 token and its rank on each line."""
    return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


@dataclass
class TokenAutomaton:
    """A trie of the vocabulary whose every step is one table look-up.

    ``steps[state, byte]`` holds the next state and, in its lowest ``bits``, how many
    tokens the step completes; ``left[state]`` says how many are still open when a
    word ends there. State 0 is the start; the last state means that no token fits.
    """

    steps: np.ndarray
    left: np.ndarray
    bits: int

    @classmethod
    def build(cls, vocabulary: Iterable[bytes]) -> TokenAutomaton:
        """Add failure links to the trie, each with the number of tokens popped on the way.

        If the bytes read so far end in a node that has no child for the next
        byte, the longest token among them is popped, then the next, until the
        rest leads to a node that has one. Links and counts are known in advance,
        so no byte is read twice. Leaves are whole tokens and are popped at once.
        A step pops at most one token for each byte of the longest token, which
        sets the number of bits for that count.
        """
        children: list[dict[int, int]] = [{}]
        tokens = {0: False}
        longest = 0
        for token in vocabulary:
            longest = max(longest, len(token))
            node = 0
            for byte in token:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            tokens[node] = node != 0
        order, links, pops = [0], {0: None}, {0: 0}
        for node in order:
            for byte, child in children[node].items():
                order.append(child)
                link, popped = 0, 1
                if not tokens.get(child):
                    link, popped = links[node], pops[node]
                    while link is not None and byte not in children[link]:
                        popped, link = popped + pops[link], links[link]
                    link = None if link is None else children[link][byte]
                links[child], pops[child] = link, popped

        inner = [node for node in order if children[node] or node == 0]
        state = {node: at for at, node in enumerate(inner)}
        none, bits = len(inner), (longest + 1).bit_length()
        steps = np.full((none + 1, 256), none << bits, dtype=np.int32 if (none + 1) << bits < 1 << 31 else np.int64)
        left = np.zeros(none + 1, dtype=np.int32)
        left[none] = -1
        for node in inner:
            at, link = state[node], links[node]
            # A link may lead to a leaf, which is popped like any leaf.
            popped = pops[node]
            if link is not None and link not in state:
                popped, link = popped + 1, 0
            if link is not None:
                steps[at] = np.where(steps[state[link]] >> bits == none, none << bits, steps[state[link]] + popped)
                left[at] = -1 if left[state[link]] < 0 else left[state[link]] + popped
            elif node:
                left[at] = -1
            for byte, child in children[node].items():
                steps[at, byte] = state[child] << bits if child in state else 1
        return cls(steps, left, bits)

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each span of bytes, all spans one byte ahead at a time; 1 for a span that no tokens make up."""
        order = np.argsort(starts - ends, kind="stable")
        begin, sizes = starts[order], (ends - starts)[order]
        longer = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0))
        states, counts = np.zeros(len(begin), dtype=np.int32), np.zeros(len(begin), dtype=np.int64)
        for at, active in enumerate(longer):
            step = self.steps[states[:active], data[begin[:active] + at]]
            states[:active] = step >> self.bits
            counts[:active] += step & ((1 << self.bits) - 1)
        left = self.left[states]
        made = np.empty(len(begin), dtype=np.int64)
        made[order] = np.where(left < 0, 1, counts + left)
        return made


def word_spans(block: Block) -> np.ndarray:
    """Where to cut texts: each word with one blank before it, and any other white space apart."""
    starts = block.starts
    glued = (starts > 0) & (block.data[starts - 1] == ord(" ")) & ~np.isin(starts, block.text_bounds)
    return np.unique(np.concatenate([starts - glued, block.ends, block.text_bounds]))


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """Add ``n_tokens`` to ``docs``: greedy longest-match tokens of the whole text.

    A text is cut into words, each with the blank before it, and other white
    space; each piece is matched from the left with the longest token of
    ``vocabulary``. A piece that cannot be matched to its end counts as one
    unknown token. Null and empty texts have none. Equal words of a block are
    matched once. A column ``n_tokens`` of the input is replaced.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(TokenAutomaton.build(vocabulary))

    def count(rows: pa.RecordBatch, block: Block) -> dict:
        cuts = word_spans(block)
        starts, ends = cuts[:-1], cuts[1:]
        _, first, same = np.unique(span_hashes(block.data, starts, ends), return_index=True, return_inverse=True)
        counts = automaton.value.count(block.data, starts[first], ends[first])[same]
        totals = block.sums(counts, np.searchsorted(cuts, block.text_bounds))
        return {"row": rows.column("row"), "n_tokens": pa.array(totals)}

    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    counted = rows.mapInArrow(per_block("text", count), rows.select("row", F.lit(0).cast("long").alias("n_tokens")).schema)
    return counted.select(*unpacked(docs, ["n_tokens"]), "n_tokens")
