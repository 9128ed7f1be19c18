"""Byte-level BPE encoding and decoding with DuckDB queries inside each Spark task.

A text is cut into words by the split pattern of the rank files. In a recursive query,
rows of (word, position, token) join the merge table; each round contracts every word's leftmost
pair of least rank until no pair merges. An ordered aggregation turns tokens back into bytes.
A task sends each distinct word through DuckDB once.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from functools import cached_property
from itertools import batched, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.llm.words import Words, blocks, text_buffers

#: How the rank files expect a text to be cut (``split_words`` finds the same matches).
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
QUERY_WORDS = 10_000  # words in a query, which holds the rows of all its rounds
KNOWN_WORDS = 600_000  # words whose tokens a Python worker remembers at most
TEXT_BYTES = 2 << 20  # text whose new words are encoded at once
LONG_WORD = 256  # bytes from which a word is merged by a queue, since rounds grow with its length
_LETTER, _NUMBER, _SPACE = 1, 2, 3

ENCODE_SQL = """
WITH RECURSIVE merging AS (
    SELECT 0 AS round, word, pos, token, next FROM symbols
    UNION ALL
    SELECT round + 1, word,
        CASE WHEN pos > spot THEN pos - 1 ELSE pos END,
        CASE WHEN pos = spot + 1 THEN merged ELSE token END,
        CASE WHEN pos = spot - 1 THEN merged ELSE next END
    FROM merging JOIN (
        SELECT word, min(rank << 32 | pos) >> 32 AS merged, min(rank << 32 | pos) & 4294967295 AS spot
        FROM merging JOIN merges USING (token, next) GROUP BY word
    ) USING (word)
    WHERE pos != spot
)
SELECT count(*) AS n, string_agg(token, ',' ORDER BY pos) AS tokens
FROM merging JOIN (SELECT word, max(round) AS round FROM merging GROUP BY word) USING (word, round)
GROUP BY word ORDER BY word
"""
DECODE_SQL = "SELECT text, list(piece ORDER BY pos) AS pieces FROM tokens JOIN pieces USING (token) GROUP BY text ORDER BY text"


def _character_kinds() -> np.ndarray:
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            kinds[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
    kinds[0xD800:0xE000] = 0
    return kinds


def split_words(texts: pa.Array, kinds: np.ndarray) -> Words:
    """The matches of ``PATTERN`` in each text, found for all texts at once."""
    raw, at = text_buffers(texts)
    padded = np.append(raw, np.zeros(8, np.uint8))
    if not len(raw):
        return Words(padded, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(at), np.int64))
    code = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
    byte = np.flatnonzero((raw & 0xC0) != 0x80)  # where each character begins
    kind, n = kinds[code], len(code)
    head = np.zeros(n + 4, bool)  # first characters of texts, and all beyond the last text
    head[np.searchsorted(byte, at[:-1][at[:-1] < at[1:]])] = True
    head[n:] = True
    run = head[:n].copy()
    run[1:] |= kind[1:] != kind[:-1]
    start = np.zeros(n + 4, bool)
    start[:n] = run & (kind == _SPACE)
    solid = np.flatnonzero(run & (kind != _SPACE))
    inner = solid[~head[solid]]
    start[inner[kind[inner - 1] == _SPACE] - 1] = True  # the last white space before a word stands apart from the rest
    start[solid[head[solid] | (code[solid - 1] != 32)]] = True  # a single space goes with the word
    quote = np.flatnonzero((code == 39) & start[:n])
    after = np.append(code, np.zeros(4, np.uint32))
    one = quote[~head[quote + 1] & np.isin(after[quote + 1], [ord(c) for c in "stmd"])]
    pair = after[quote + 1].astype(np.int64) << 32 | after[quote + 2]
    two = quote[~head[quote + 1] & ~head[quote + 2] & np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]
    start[one + 1] = start[two + 1] = False
    start[one + 2] = start[two + 3] = True
    first = byte[np.flatnonzero(start[:n])]
    return Words(padded, first, np.diff(np.append(first, len(raw))), np.searchsorted(first, at))


class Codec:
    """Tokens of words by a rank file's merges; remembers the words it has seen."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in rank_file.splitlines() if line)}
        merges = [(ranks[w[:k]], ranks[w[k:]], r) for w, r in ranks.items() for k in range(1, len(w)) if w[:k] in ranks and w[k:] in ranks]
        self.kinds = _character_kinds()
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        token, following, rank = np.array(merges, np.int64).T
        self.tables = {
            "merges": pa.table({"token": token, "next": following, "rank": rank}),
            "pieces": pa.table({"token": pa.array(ranks.values(), pa.int64()), "piece": pa.array(ranks.keys(), pa.binary())}),
        }
        self.db = None
        self.forget()

    @cached_property
    def merged(self) -> dict[tuple[int, int], int]:
        """What each pair merges to; only long words need it here."""
        return dict(zip(zip(*(self.tables["merges"].column(c).to_pylist() for c in ("token", "next")), strict=True), self.tables["merges"].column("rank").to_pylist(), strict=True))

    def query(self, statement: str, **rows: pa.Table) -> pa.Table:
        """Run a statement over the merges, the pieces and the given rows."""
        if self.db is None:
            self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
            for name, table in self.tables.items():
                self.db.register("given", table)
                self.db.sql(f"CREATE TABLE {name} AS FROM given")
        for name, table in rows.items():
            self.db.register(name, table)
        found = self.db.sql(statement).to_arrow_table().combine_chunks()
        for name in rows:
            self.db.unregister(name)
        return found

    def close(self) -> None:
        """Give back the database's memory; words stay known."""
        if self.db is not None:
            self.db.close()
            self.db = None

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted, with the place of each word in the lists
        self.place = np.zeros(0, np.int64)
        self.count, self.tokens = np.zeros(0, np.int64), []

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, list[str]]:
        """For each word: how many tokens, and the tokens joined by commas."""
        size = np.array([len(w) for w in words], np.int64)
        token = self.single[np.frombuffer(b"".join(words), np.uint8)]
        following, ends = np.append(token[1:], -1), np.cumsum(size)
        following[ends - 1] = -1
        pos = np.arange(len(token)) - np.repeat(ends - size, size)
        symbols = pa.table({"word": np.repeat(np.arange(len(words)), size), "pos": pos, "token": token, "next": following})
        out = self.query(ENCODE_SQL, symbols=symbols)
        return out.column("n").to_numpy(), out.column("tokens").to_pylist()

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The bytes of each text, given all texts' tokens in a row and how many each has."""
        text = np.repeat(np.arange(len(counts)), counts)
        out = self.query(DECODE_SQL, tokens=pa.table({"text": text, "pos": np.arange(len(text)), "token": ids}))
        pieces = out.column("pieces").combine_chunks() if len(out) else pa.array([], pa.list_(pa.binary()))
        raw, at = _bytes_of(pieces.flatten())
        cuts = at[np.append(0, np.cumsum(pieces.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))].tolist()
        decoded = dict(zip(out.column("text").to_pylist(), (raw[a:b] for a, b in pairwise(cuts)), strict=True))
        return [decoded.get(k, b"") for k in range(len(counts))]

    def encode_long(self, word: bytes) -> list[int]:
        """The same merges for one long word, with the next pair taken from a queue."""
        token: list[int | None] = self.single[np.frombuffer(word, np.uint8)].tolist()
        left, right = list(range(-1, len(token) - 1)), [*range(1, len(token)), -1]
        waiting = [(self.merged[pair], k, *pair) for k, pair in enumerate(pairwise(token)) if pair in self.merged]
        heapq.heapify(waiting)
        while waiting:
            merged, k, a, b = heapq.heappop(waiting)
            after = right[k]
            if token[k] != a or after < 0 or token[after] != b:
                continue  # one of the two has merged meanwhile
            token[k], token[after], right[k] = merged, None, right[after]
            if right[k] >= 0:
                left[right[k]] = k
            for spot in (left[k], k):
                if spot >= 0 and right[spot] >= 0 and (pair := (token[spot], token[right[spot]])) in self.merged:
                    heapq.heappush(waiting, (self.merged[pair], spot, *pair))
        return [t for t in token if t is not None]

    def look_up(self, blocks_of_words: list[Words]) -> list[np.ndarray]:
        """The place of every word in the lists, after adding those that are new."""
        if len(self.tokens) > KNOWN_WORDS:
            self.forget()
        found, short, long = [], {}, {}
        for words in blocks_of_words:
            hashes = words.hashes()
            distinct, example, back = np.unique(hashes, return_index=True, return_inverse=True)
            new = np.flatnonzero(~np.isin(distinct, self.hashes, assume_unique=True))
            data = words.lowered.tobytes()
            for h, a, n in zip(distinct[new].tolist(), words.start[example[new]].tolist(), words.length[example[new]].tolist(), strict=True):
                (short if n < LONG_WORD else long)[h] = data[a : a + n]
            found.append((distinct, back))
        for some in batched(short.values(), QUERY_WORDS):
            count, tokens = self.encode(list(some))
            self.count = np.append(self.count, count)
            self.tokens += tokens
        for word in long.values():
            tokens = self.encode_long(word)
            self.count = np.append(self.count, len(tokens))
            self.tokens.append(",".join(map(str, tokens)))
        if new := [*short, *long]:
            known = np.append(self.hashes, np.array(new, np.uint64))
            order = np.argsort(known)
            self.hashes, self.place = known[order], np.append(self.place, np.arange(len(new)) + len(self.place))[order]
        return [self.place[np.searchsorted(self.hashes, distinct)][back] for distinct, back in found]


def _bytes_of(values: pa.Array) -> tuple[bytes, np.ndarray]:
    raw, at = text_buffers(values.cast(pa.large_binary()).view(pa.large_string()))
    return raw.tobytes(), at


_CODECS: dict[bytes, Codec] = {}


def codec(rank_file: bytes) -> Codec:
    """The worker's codec for a rank file; its tasks share what it remembers."""
    key = hashlib.sha256(rank_file).digest()
    if key not in _CODECS:
        _CODECS[key] = Codec(rank_file)
    return _CODECS[key]


def _round_trip(rank_file: bytes, with_ids: bool):
    def run(batches):
        own = codec(rank_file)
        for batch in blocks(batches, "text", TEXT_BYTES):
            parts = [split_words(part.column("text"), own.kinds) for part in blocks([batch], "text")]
            counts, ids, ids_hash, text_hash = [], [], [], []
            for words, place in zip(parts, own.look_up(parts), strict=True):
                total, place = np.append(0, np.cumsum(own.count[place])), place.tolist()
                tokens = [",".join([own.tokens[p] for p in place[a:b]]) for a, b in pairwise(words.first.tolist())]
                counts.append(np.diff(total[words.first]))
                ids.append(np.fromstring(",".join(filter(None, tokens)), np.int32, sep=","))
                ids_hash += [hashlib.sha256(t.encode()).hexdigest() for t in tokens]
                text_hash += [hashlib.sha256(t).hexdigest() for t in own.decode(ids[-1], counts[-1])]
            counts, ids = np.concatenate(counts), np.concatenate(ids)
            columns, names = [batch.column("id"), counts, ids_hash, text_hash], ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), ids))
                names.append("ids")
            yield pa.record_batch(columns, names)
        own.close()

    return run


def rank_bytes(path: str | None = None) -> bytes:
    """A rank file's content; by default the multilingual one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Tokens of each whole text, and digests that prove the round trip.

    Returns a row per input row: the id, n_tokens, ids_sha256 (of the decimal tokens joined by
    commas), decoded_sha256 (of the bytes that the tokens decode to) and, unless ``with_ids`` is
    false, ids. A null text reads as empty: no tokens, digests of nothing. Ids may be null or
    repeat; other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(_round_trip(ranks, with_ids), schema).withColumnRenamed("id", id_col)


def decode_ids(tokens: DataFrame, ranks: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The bytes that each row's tokens stand for, as (id, decoded); null and empty give no bytes."""

    def run(batches):
        own = codec(ranks)
        for batch in batches:
            ids = batch.column("ids").fill_null([])
            decoded = own.decode(ids.flatten().to_numpy(), ids.value_lengths().to_numpy())
            yield pa.record_batch([batch.column("id"), pa.array(decoded, pa.binary())], ["id", "decoded"])
        own.close()

    kind = tokens.schema[id_col].dataType.simpleString()
    source = tokens.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return source.mapInArrow(run, f"id {kind}, decoded binary").withColumnRenamed("id", id_col)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's tokens and of their decoding."""
    return encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), rank_bytes(), with_ids=False)
