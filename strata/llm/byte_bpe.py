"""Byte-level BPE encoding and decoding by DuckDB queries inside Spark tasks.

Each task keeps the merge table in a DuckDB of its own. The distinct new words
of a batch become rows of tokens and positions; a recursive query contracts the
leftmost pairs of lowest rank in every word until none can merge. Decoding joins
ids to their bytes and aggregates them in order.
"""

from __future__ import annotations

import base64
import hashlib
import sys
import tempfile
from collections.abc import Iterator

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_vocabulary
from strata.llm.memory import give_back
from strata.session import read_table

# Executors get the functions below by value and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Where texts are split before encoding; no token reaches across.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Letters of distinct words encoded by one query, rows that it may pile up, words remembered by a worker, and tokens
#: decoded by one query.
QUERY_BYTES, STEP_ROWS, KEPT_WORDS, DECODED_TOKENS = 60_000, 4_000_000, 500_000, 250_000

#: A token's place is its word's number and its position, packed into one number so that one sort finds every token's
#: successor. A pair's rank, its position and the distance to its second token are packed likewise, so the least is the
#: leftmost of lowest rank. Positions have 31 bits, as many as the longest string needs; distances, the lengths of tokens, 15.
#: A word without pairs is done: its tokens are kept and not looked at again.
ENCODE = """
WITH RECURSIVE parts(step, place, id, done) AS (
    SELECT 0, place, id, false FROM new_parts
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT p.step, p.place, p.id, p.place >> 31 AS word,
               (m.merged::BIGINT << 46) | ((p.place & 2147483647) << 15) | ((p.next_place - p.place) & 32767) AS pair
        FROM (
            SELECT *, lead(id) OVER w AS next_id, lead(place) OVER w AS next_place
            FROM parts WHERE step < $steps AND NOT done WINDOW w AS (ORDER BY place)
        ) p LEFT JOIN merges m
          ON m.ids = CASE WHEN p.place >> 31 = p.next_place >> 31 THEN (p.id::BIGINT << 32) | p.next_id END
    )
    SELECT step + 1, p.place, CASE WHEN p.pair = b.pair THEN (b.pair >> 46)::INT ELSE p.id END, b.pair IS NULL
    FROM pairs p LEFT JOIN (SELECT word, min(pair) AS pair FROM pairs WHERE pair IS NOT NULL GROUP BY word) b USING (word)
    WHERE b.pair IS NULL OR (p.place & 2147483647) <> ((b.pair >> 15) & 2147483647) + (b.pair & 32767))
)
SELECT place, id, done FROM parts WHERE done OR step = $steps ORDER BY place
"""

DECODE = """
SELECT text, array_to_string(list(letters ORDER BY pos), '') AS letters
FROM tokens JOIN vocabulary USING (id) GROUP BY text
"""


def _positions(lengths: np.ndarray) -> np.ndarray:
    """0 .. n - 1 for every n of ``lengths``, end to end."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class Codec:
    """Encodes and decodes with one rank file, given as its text."""

    def __init__(self, ranks: str) -> None:
        self.ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        merges = [(self.ranks[t[:i]], self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                  for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.joined = np.zeros((256, 256), bool)  # bytes that stand side by side in some token
        for t in self.ranks:
            for a, b in zip(t, t[1:]):
                self.joined[a, b] = True
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": tempfile.gettempdir()})
        left, right, merged = (np.array(x, np.int64) for x in zip(*merges))
        self._store("merges", pa.table({"ids": left << 32 | right, "merged": merged.astype(np.int32)}))
        # Bytes stand as the Latin-1 letters of the same numbers, which text functions can join.
        self._store("vocabulary", pa.table({"id": pa.array(list(self.ranks.values()), pa.int32()),
                                            "letters": [t.decode("latin-1") for t in self.ranks]}))
        self.known: dict[str, bytes] = {}  # 32-bit ids

    def _store(self, name: str, rows: pa.Table) -> None:
        self.db.register("given", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _contract(self, words: list[str]) -> None:
        """Encode words that are no token as a whole."""
        coded = [w.encode() for w in words]
        numbers, lengths = np.arange(len(words)), np.array([len(x) for x in coded])
        ids = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
        while len(numbers):
            # The query keeps every step's rows, so long words take several rounds of fewer steps.
            steps = max(8, STEP_ROWS // len(ids))
            self.db.register("new_parts", pa.table({"place": np.repeat(numbers << 31, lengths) + _positions(lengths), "id": ids}))
            found = self.db.sql(ENCODE, params={"steps": int(steps)}).to_arrow_table()
            self.db.unregister("new_parts")
            ids, raw = found["id"].to_numpy(), found["id"].to_numpy().tobytes()
            numbers, starts, lengths = np.unique(found["place"].to_numpy() >> 31, return_index=True, return_counts=True)
            done = found["done"].to_numpy()[starts]
            for word, start, size in zip(numbers[done].tolist(), starts[done].tolist(), lengths[done].tolist()):
                self.known[words[word]] = raw[4 * start:4 * (start + size)]
            ids, numbers, lengths = ids[np.repeat(~done, lengths)], numbers[~done], lengths[~done]

    def learn(self, words: set[str]) -> None:
        """Make sure that all these words' tokens are known."""
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        part: list[str] = []
        size = 0
        for word in words:
            if word in self.known:
                continue
            whole = self.ranks.get(word.encode())
            if whole is not None:
                self.known[word] = np.int32(whole).tobytes()
                continue
            part.append(word)
            size += len(word)
            if size > QUERY_BYTES:
                self._contract(part)
                part, size = [], 0
        if part:
            self._contract(part)

    def _pieces(self, word: str) -> list[str]:
        """A long word cut between letters that no token joins, so its pieces are encoded on their own."""
        if len(word) <= QUERY_BYTES:
            return [word]
        raw = word.encode()
        data = np.frombuffer(raw, np.uint8)
        cuts = np.flatnonzero(~self.joined[data[:-1], data[1:]] & (data[1:] & 0xC0 != 0x80)) + 1
        return [raw[a:b].decode() for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(raw)])]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; none for null."""
        split = [WORD.findall(t or "") for t in texts]
        for i, text in enumerate(texts):
            if len(text or "") > QUERY_BYTES:
                split[i] = [piece for word in split[i] for piece in self._pieces(word)]
        self.learn({w for words in split for w in words})
        return [np.frombuffer(b"".join([self.known[w] for w in words]), np.int32) for words in split]

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes that each sequence of ids stands for."""
        out: list[list[bytes]] = [[] for _ in ids]
        texts = np.repeat(np.arange(len(ids), dtype=np.int32), [len(x) for x in ids])
        tokens = np.concatenate([np.array([], np.int32), *ids])
        # A long text takes several queries, each for the tokens that follow.
        for at in range(0, len(tokens), DECODED_TOKENS):
            part = slice(at, at + DECODED_TOKENS)
            self.db.register("tokens", pa.table({"text": texts[part], "pos": np.arange(len(tokens[part])), "id": tokens[part]}))
            for text, letters in self.db.execute(DECODE).fetchall():
                out[text].append(letters.encode("latin-1"))
            self.db.unregister("tokens")
        return [b"".join(parts) for parts in out]


def groups_of(texts: list[str | None], size: int = 2 * DECODED_TOKENS) -> Iterator[list[str | None]]:
    """Runs of texts of about ``size`` characters."""
    part: list[str | None] = []
    held = 0
    for text in texts:
        part.append(text)
        held += len(text or "")
        if held > size:
            yield part
            part, held = [], 0
    if part:
        yield part


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", name: str = "ids") -> DataFrame:
    """Add column ``name``: the token ids of each text, as an array; empty for null and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(shared.value)
        for batch in batches:
            yield pd.Series([ids for part in groups_of(batch.tolist()) for ids in codec.encode(part)], dtype=object)

    return docs.withColumn(name, F.pandas_udf(run, "array<int>")(F.col(text)))


def decode_ids(tokens: DataFrame, ranks: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add column ``name``: the bytes that an array of token ids stands for; empty for null and empty arrays."""
    shared = tokens.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(shared.value)
        for batch in batches:
            arrays = [np.array([] if x is None else x, np.int32) for x in batch]
            cuts = np.cumsum([len(x) for x in arrays]) // DECODED_TOKENS if len(arrays) else np.array([])
            yield pd.Series([raw for cut in np.unique(cuts) for raw in
                             codec.decode([arrays[i] for i in np.flatnonzero(cuts == cut)])], dtype=object)

    return tokens.withColumn(name, F.pandas_udf(run, "binary")(F.col(ids)))


def _codec(kept: dict) -> Codec:
    """The worker process's codec, made by its first task."""
    if "codec" not in kept:
        kept["codec"] = Codec(kept["ranks"])
    return kept["codec"]


def round_trip(docs: DataFrame, ranks: str, text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``: each text encoded, and its ids decoded again.

    Only the digests leave the task unless ``keep_ids`` asks for the column ``ids``
    too, so the ids of a corpus need not be stored to be compared. One worker does
    both ways with one merge table. Null counts as empty; columns of the same names
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})
    fields = {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    if keep_ids:
        fields["ids"] = "array<int>"

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(shared.value)
        for batch in batches:
            give_back()
            # A batch may hold a task's whole share of texts, so results leave part by part.
            for part in groups_of(batch.tolist()):
                ids = codec.encode(part)
                yield pd.DataFrame([(len(x), hashlib.sha256(",".join(map(str, x.tolist())).encode()).hexdigest(),
                                     hashlib.sha256(raw).hexdigest(), x)[:len(fields)] for x, raw in zip(ids, codec.decode(ids))],
                                   columns=list(fields))

    made = F.pandas_udf(run, ", ".join(f"{name} {kind}" for name, kind in fields.items()))(F.col(text))
    return docs.withColumn("made__", made).select(*[c for c in docs.columns if c not in fields], "made__.*")


def document_bpe_round_trip(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return round_trip(docs, read_vocabulary(RANKS, tokenizers)).drop("text")
