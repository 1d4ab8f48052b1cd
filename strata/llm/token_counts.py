"""Token counts by a finite-state transducer compiled from a BPE vocabulary.

Encoding a word is a walk through a deterministic transducer: each byte leads
to one next state and emits by how much the token count changes. A state keeps
only what later merges can depend on: for every token that may still be under
way, the token before it and the count up to there. States are compiled when a
text first reaches them.

Texts are laid end to end and cut into chunks that are walked side by side. A
chunk that ends a word leaves in the same state wherever it was entered, so its
map is constant; carrying the last constant map forward gives every chunk its
entry state, and the few bytes before its first word end are then walked from it.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_vocabulary
from strata.session import read_table

# Executors get the functions below by value and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOCABULARY = "word_bpe_49k.json"
MAX_TOKENS = 2048
#: How the vocabulary splits lower-cased text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
WORD_END = "</w>"
#: Added to a word's last byte: it merges differently from the same byte inside a word.
LAST = 256
IDLE = 512
CHUNK = 256
#: Bytes walked at a time, and table cells kept before the transducer is compiled anew.
BATCH_BYTES, MAX_CELLS = 1 << 20, 30 << 20
#: Bits of a packed transition that hold the change of the count, plus an offset.
COUNT_BITS, COUNT_ZERO = 8, 128


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1 for itself, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Transducer:
    """Counts the tokens of words, compiling transitions on demand."""

    def __init__(self, vocabulary: str) -> None:
        """``vocabulary`` is the JSON text of a BPE tokenizer with word ends."""
        stated = json.loads(vocabulary)
        self.special = [t["content"] for t in stated["added_tokens"]]
        letters, tokens = byte_letters(), {}

        def number(token: str) -> int:
            inner = token.removesuffix(WORD_END)
            symbols = [letters[c] for c in inner]
            if inner != token:
                symbols[-1] += LAST
            return tokens.setdefault(tuple(symbols), len(tokens))

        for b in range(2 * LAST):
            tokens[(b,)] = b
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(stated["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[number(left), number(right)] = rank, number(left + right)
        self.symbols = list(tokens)
        self.trie: dict[int, int] = {}
        self.token_at: dict[int, int] = {}
        self.inner = {0}
        for symbols, token in tokens.items():
            node = 0
            for c in symbols:
                self.inner.add(node)
                node = self.trie.setdefault(node * IDLE + c, len(self.trie) + 1)
            self.token_at[node] = token
        self.fits: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self, width: int = 128) -> None:
        """Start with the root state only; its idle transition stays there."""
        root = ((0, -1, 0),)
        self.states, self.numbers = [root], {root: 0}
        self.columns = np.full(IDLE + 1, -1, np.int64)
        self.columns[IDLE], self.used, self.width = 0, 1, width
        self.table = np.full((1024, width), -1, np.int32)
        self.table[0, 0] = COUNT_ZERO

    def _make_room(self, symbols: np.ndarray) -> None:
        """Give every symbol a column; start anew when the table is full."""
        present = np.flatnonzero(np.bincount(symbols, minlength=IDLE))
        if len(self.states) * self.width > MAX_CELLS:
            self._forget(self.width)
        if self.used + (self.columns[present] < 0).sum() > self.width:
            self._forget(IDLE + 1)
        new = present[self.columns[present] < 0]
        self.columns[new] = np.arange(self.used, self.used + len(new))
        self.used += len(new)

    def encode(self, symbols: tuple[int, ...]) -> list[int]:
        """Tokens of a word by merging the leftmost pair of lowest rank until none is left."""
        ids = list(symbols)
        while len(ids) > 1:
            best = min(((self.merges.get(p, (1 << 30, 0)), i) for i, p in enumerate(zip(ids, ids[1:]))),
                       key=lambda x: (x[0][0], x[1]))
            (rank, merged), at = best
            if rank == 1 << 30:
                break
            ids[at:at + 2] = [merged]
        return ids

    def _follows(self, before: int, token: int) -> bool:
        """Whether ``token`` stays whole after ``before`` (-1: at the start of a word)."""
        known = self.fits.get((before, token))
        if known is None:
            both = self.symbols[token] if before < 0 else self.symbols[before] + self.symbols[token]
            known = self.encode(both) == ([token] if before < 0 else [before, token])
            self.fits[before, token] = known
        return known

    def _compile(self, state: int, symbol: int) -> int:
        """The packed transition of a state on a symbol."""
        under_way, last, change = [], -1, 0
        for node, before, count in self.states[state]:
            child = self.trie.get(node * IDLE + symbol)
            if child is None:
                continue
            if last < 0 and child in self.token_at and self._follows(before, self.token_at[child]):
                last, change = self.token_at[child], count + 1
            if child in self.inner:
                under_way.append((child, before, count))
        if symbol >= LAST:
            return change + COUNT_ZERO
        key = (*((n, b, c - change) for n, b, c in under_way), (0, last, 0))
        number = self.numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
            if number == len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
        return (number << COUNT_BITS) + change + COUNT_ZERO

    def _walk(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exit states, and the count's change at each byte, of [byte, chunk] ``symbols`` from given states."""
        columns = self.columns[symbols]
        changes = np.empty(symbols.shape, np.int16)
        for i, column in enumerate(columns):
            packed = self.table[state, column]
            if packed.min() < 0:
                for at in np.flatnonzero(packed < 0):
                    if self.table[state[at], column[at]] < 0:
                        self.table[state[at], column[at]] = self._compile(int(state[at]), int(symbols[i, at]))
                packed = self.table[state, column]
            changes[i] = packed & ((1 << COUNT_BITS) - 1)
            state = packed >> COUNT_BITS
        return state, changes - COUNT_ZERO

    def changes(self, symbols: np.ndarray) -> np.ndarray:
        """The change of the token count at each byte of words laid end to end."""
        self._make_room(symbols)
        chunks = -(-len(symbols) // CHUNK)
        grid = np.full(chunks * CHUNK, IDLE, np.int64)
        grid[:len(symbols)] = symbols
        grid = grid.reshape(chunks, CHUNK).T
        ends = (grid >= LAST) & (grid < IDLE)
        head = np.where(ends.any(0), ends.argmax(0) + 1, CHUNK)  # bytes up to the first word end
        head[0] = 0
        in_head = np.arange(CHUNK)[:, None] < head
        leaves, out = self._walk(np.where(in_head, IDLE, grid), np.zeros(chunks, np.int64))
        known = ends.any(0)
        known[0] = True
        waiting = np.arange(1, chunks)
        while len(waiting):  # more than once only where a word spans whole chunks
            ready = waiting[known[waiting - 1]]
            length = head[ready].max()
            part = np.where(in_head[:length, ready], grid[:length, ready], IDLE)
            left, changes = self._walk(part, leaves[ready - 1])
            out[:length, ready] += changes
            whole = ~known[ready]
            leaves[ready[whole]] = left[whole]
            waiting = waiting[~known[waiting - 1]]
            known[ready] = True
        return out.T.ravel()[:len(symbols)]

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; special strings inside a text are one token each."""
        total = np.zeros(len(texts), np.int64)
        parts: list[bytes] = []
        owners: list[int] = []
        held = 0

        def flush() -> None:
            nonlocal held
            data = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64)
            if len(data):
                line_end = data == 10
                symbols = (data[:-1] + LAST * line_end[1:])[~line_end[:-1]]
                lengths = [len(p) - p.count(b"\n") for p in parts]
                counted = np.append(0, np.cumsum(self.changes(symbols)))
                stops = np.cumsum(lengths)
                np.add.at(total, owners, counted[stops] - counted[stops - lengths])
            parts.clear(), owners.clear()
            held = 0

        for i, text in enumerate(texts):
            pieces = [text or ""]
            for special in self.special:
                pieces = [x for p in pieces for x in p.split(special)]
            total[i] = len(pieces) - 1
            for piece in pieces:
                lowered = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                words = WORD.findall(lowered)
                if words:
                    parts.append(("\n".join(words) + "\n").encode())
                    owners.append(i)
                    held += len(parts[-1])
                if held > BATCH_BYTES:
                    flush()
        flush()
        return total


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add column ``name``: the tokens of each text by the vocabulary, given as JSON text.

    Null, empty and blank texts have none. Rows and other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kept = shared.value  # lives as long as the worker process, so later tasks find what is compiled
        for batch in batches:
            if "transducer" not in kept:
                kept["transducer"] = Transducer(kept["vocabulary"])
            yield pd.Series(kept["transducer"].count(batch.tolist()))

    return docs.withColumn(name, F.pandas_udf(run, "bigint")(F.col(text)))


def document_token_counts(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, read_vocabulary(VOCABULARY, tokenizers)).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))
