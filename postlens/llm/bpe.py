"""Byte-level BPE encoding and decoding of whole texts.

Tasks cut some megabytes of text at a time into pieces that the split pattern
never joins. Each different piece is split into words, the matches of the
pattern, and words are looked up in a bounded table of known ones. Words not
seen before are encoded by a recursive DuckDB query inside the task: one row
per word holds its tokens and the rank of every pair, each step contracts the
leftmost pair of lowest rank and joins the merge table for the two pairs that
this changes, and words without a mergeable pair drop out. An ordered
aggregation over the ids gives the bytes back. Texts are put together from
their pieces as whole Arrow columns. Nothing is shuffled, so a lost executor
costs only its own tasks.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.shipping import ship_package
from postlens.llm.textkernel import Texts, slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The recursion keeps a word's tokens of every step, so their number grows with the square of its length.
SQUARES_PER_QUERY = 4_000_000
LONGEST_ROW_WORD = 200
#: Words that a task remembers, some 60 bytes each; those not used for longest are forgotten.
CACHED_PIECES = 500_000
#: Bytes of text encoded at a time; the different words and query rows of that much are in memory.
TEXT_BYTES = 1 << 22

#: ASCII white space, and the next to last bytes of all other white space in UTF-8.
_BLANK = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
_MAYBE_BLANK = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])

#: The token before and after every word, and the cost of pairs that never merge.
EDGE, NEVER = 16777215, 2147483647

#: Every way to cut a token into two others; bytes are in hexadecimal digits.
MERGES_SQL = """
CREATE TABLE merges AS
SELECT l.tok::BIGINT * 16777216 + r.tok AS pair, whole.tok AS merged
FROM (SELECT tok, bytes, unnest(range(2, length(bytes), 2)) AS cut FROM vocabulary) whole
JOIN vocabulary l ON l.bytes = left(whole.bytes, cut) JOIN vocabulary r ON r.bytes = substr(whole.bytes, cut + 1)
"""

ENCODE_SQL = f"""
WITH RECURSIVE part(word, toks, costs, merged, place) AS (
    SELECT word, toks, costs, list_min(costs), list_position(costs, list_min(costs)) FROM start
    UNION ALL (
        WITH contracted AS (
            SELECT word, toks[:place - 1] || [part.merged] || toks[place + 2:] AS toks,
                   costs[:place - 2] || [coalesce(l.merged, {NEVER}), coalesce(r.merged, {NEVER})] || costs[place + 2:] AS costs
            FROM part LEFT JOIN merges l ON l.pair = toks[place - 1]::BIGINT * 16777216 + part.merged
            LEFT JOIN merges r ON r.pair = part.merged::BIGINT * 16777216 + toks[place + 2]
            WHERE part.merged < {NEVER}
        )
        SELECT word, toks, costs, list_min(costs), list_position(costs, list_min(costs)) FROM contracted
    )
)
SELECT toks[2:-2] AS toks FROM part WHERE merged = {NEVER} ORDER BY word
"""

DECODE_SQL = """
SELECT piece, unhex(string_agg(bytes, '' ORDER BY pos)) AS bytes
FROM ids JOIN vocabulary USING (tok) GROUP BY piece ORDER BY piece
"""


def _follows_text(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the character before each place is surely not white space."""
    last, other = (data.take(places - k, mode="wrap") for k in (1, 2))
    return ~_BLANK[last] & ((last < 128) | ~_MAYBE_BLANK[other])


def cut(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all texts in order, and where among them each text begins and the last one ends.

    A space after a character that is not white space always begins a match of
    the split pattern, so texts are cut there.
    """
    data = texts.data
    spaces = np.flatnonzero(data == 32)
    begins = np.zeros(len(data) + 1, bool)
    begins[spaces[_follows_text(data, spaces)]] = True
    begins[texts.offsets] = True
    bounds = np.flatnonzero(begins)
    pieces = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return pieces, np.searchsorted(bounds, texts.offsets)


def joined(values: pa.Array, order: pa.Array, bounds: np.ndarray) -> pa.Array:
    """The binary ``values`` in this order, those between two ``bounds`` joined to one."""
    _, offsets, data = values.take(order).buffers()
    ends = np.frombuffer(offsets, np.int64)[bounds]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(ends), data])


class Codec:
    """Encodes and decodes pieces of text with one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        import duckdb
        import regex

        self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line)}
        self.find = regex.compile(pattern).findall
        single = [bytes([b]) for b in range(256)]
        self.of_byte = np.array([*map(self.ranks.__getitem__, single), EDGE], np.int32)
        self.byte_costs = np.full((257, 257), NEVER, np.int32)
        self.byte_costs[:256, :256] = [[self.ranks.get(a + b, NEVER) for b in single] for a in single]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self.db.register("given", pa.table({"tok": np.array(list(self.ranks.values()), np.int32), "bytes": [t.hex() for t in self.ranks]}))
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM given")
        self.db.unregister("given")
        self.db.execute(MERGES_SQL)
        self.known = pa.table({"word": pa.array([], pa.large_string()), "ids": pa.array([], pa.large_binary()),
                               "decoded": pa.array([], pa.large_binary())})

    def _query(self, sql: str, name: str, **columns) -> pa.Table:
        self.db.register(name, pa.table(columns))
        try:
            return self.db.sql(sql).to_arrow_table()
        finally:
            self.db.unregister(name)

    def _long_word(self, word: bytes) -> np.ndarray:
        """The same merges for one long word, with a heap over a linked list of its parts."""
        parts, after = [word[i:i + 1] for i in range(len(word))], list(range(1, len(word) + 1))
        before = list(range(-1, len(word) - 1))

        def push(i: int) -> None:
            if i >= 0 and after[i] < len(word) and (rank := self.ranks.get(parts[i] + parts[after[i]])) is not None:
                heapq.heappush(heap, (rank, i, parts[i], parts[after[i]]))

        heap: list = []
        for i in range(len(word)):
            push(i)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= len(word) or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = left + right, b"", after[j]
            if after[i] < len(word):
                before[after[i]] = i
            push(before[i])
            push(i)
        return np.array([self.ranks[p] for p in parts if p], np.int32)

    def _merge(self, words: pa.Array) -> pa.Array:
        """Lists of the ids of each word."""
        sizes = pc.binary_length(words).to_numpy()
        short = sizes <= LONGEST_ROW_WORD
        lists = [pa.array([self._long_word(w.encode()) for w in words.filter(pa.array(~short)).to_pylist()], pa.list_(pa.int32()))]
        texts, sizes = Texts(words.filter(pa.array(short))), sizes[short]
        steps = np.flatnonzero(np.diff(np.cumsum(sizes ** 2) // SQUARES_PER_QUERY)) + 1
        for first, after in zip([0, *steps], [*steps, len(sizes)]):
            ends = np.cumsum(sizes[first:after] + 2)
            if not len(ends):
                continue
            inside = np.ones(ends[-1], bool)
            inside[np.append(0, ends[:-1])] = inside[ends - 1] = False
            symbols = np.full(ends[-1], 256)
            symbols[inside] = texts.data[texts.offsets[first]:texts.offsets[after]]
            offsets = np.append(0, ends).astype(np.int32)
            found = self._query(
                ENCODE_SQL, "start", word=np.arange(len(ends), dtype=np.int32),
                toks=pa.ListArray.from_arrays(offsets, self.of_byte[symbols]),
                costs=pa.ListArray.from_arrays(offsets, self.byte_costs[symbols, np.roll(symbols, -1)]))["toks"]
            lists += found.cast(pa.list_(pa.int32())).chunks
        return pa.concat_arrays(lists).take(pa.array(np.argsort(np.argsort(short, kind="stable"))))

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word (one match of the split pattern)."""
        return [ids.values.to_numpy() for ids in self._merge(pa.array(words, pa.large_string()))]

    def _learn(self, words: pa.Array) -> pa.Table:
        """Words with their ids (little-endian unsigned 32-bit) and the bytes that these stand for."""
        found = self._merge(words)
        sizes, ids = pc.list_value_length(found).to_numpy(), pc.list_flatten(found).to_numpy()
        decoded = pa.array([], pa.large_binary())
        if len(words):
            decoded = self._query(DECODE_SQL, "ids", piece=np.repeat(np.arange(len(words)), sizes), pos=np.arange(len(ids)),
                                  tok=ids)["bytes"].cast(pa.large_binary())
        ends = np.append(0, np.cumsum(sizes)) * 4
        coded = pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
        return pa.table({"word": words, "ids": coded, "decoded": decoded})

    def _look_up(self, words: pa.Array) -> pa.Table:
        """A row for each of these different words, which are then the last to be forgotten."""
        place = pc.index_in(words, self.known["word"])
        new = place.is_null()
        table = pa.concat_tables([self.known, self._learn(words.filter(new))]).combine_chunks()
        place = place.fill_null(0).to_numpy().copy()
        place[new.to_numpy(zero_copy_only=False)] = np.arange(len(self.known), len(table))
        unused = np.ones(len(table), bool)
        unused[place] = False
        rows = table.take(pa.array(place))
        self.known = pa.concat_tables([rows, table.filter(pa.array(unused))])[:CACHED_PIECES].combine_chunks()
        return rows

    def _split(self, pieces: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Words of all pieces in order, and where among them each piece begins and the last one ends."""
        texts = Texts(pieces)
        data, bounds = texts.data, texts.offsets
        # Pieces are searched together up to the next one that a match could join to the piece before it.
        alone = bounds[:-1][(data[bounds[:-1]] != 32) | ~_follows_text(data, bounds[:-1]) | (bounds[:-1] == 0)].tolist()
        whole = data.tobytes()
        words = pa.array([w for i, j in zip(alone, [*alone[1:], len(data)]) for w in self.find(whole[i:j].decode()) if w],
                         pa.large_string())
        ends = Texts(words).offsets
        if ends[-1] == len(data):
            return words, np.searchsorted(ends, bounds)
        # The pattern leaves characters out, so places in the text say nothing about places among the words.
        found = [list(filter(None, self.find(p))) for p in pieces.to_pylist()]
        return pa.array([w for ws in found for w in ws], pa.large_string()), np.cumsum([0, *map(len, found)])

    def encode(self, texts: Texts) -> tuple[pa.Array, pa.Array]:
        """Ids and decoded bytes of whole texts."""
        pieces, text_bounds = cut(texts)
        pieces = pieces.dictionary_encode()
        words, piece_bounds = self._split(pieces.dictionary)
        words = words.dictionary_encode()
        rows = self._look_up(words.dictionary)
        return tuple(joined(joined(rows[name].combine_chunks(), words.indices, piece_bounds), pieces.indices, text_bounds)
                     for name in ("ids", "decoded"))

    def encode_texts(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """The same for a list of texts."""
        ids, decoded = self.encode(Texts(pa.array(texts, pa.large_string())))
        return list(zip(ids.to_pylist(), decoded.to_pylist()))


def encode_batches(rank_file: bytes, pattern: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids and decoded bytes for batches of ``(doc_id, text)``.

    Spark keeps a Python worker for later tasks of any kind, so the vocabulary
    and what was remembered are dropped at the end.
    """
    codec = Codec(rank_file, pattern)
    try:
        for batch in batches:
            for part, texts in slices(batch, size=TEXT_BYTES):
                ids, decoded = codec.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pc.divide(pc.binary_length(ids), 4), ids.cast(pa.binary()), decoded.cast(pa.binary())],
                    ["doc_id", "n_tokens", "ids", "decoded"])
    finally:
        codec.db.close()
        del codec
        pa.default_memory_pool().release_unused()


def encode_documents(docs: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)`` for every row of ``docs``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers and
    ``decoded`` the bytes they decode to, which equal the text in UTF-8. A null
    or empty text has no tokens; repeated rows and null ids are kept as they
    are, and other columns are ignored. ``rank_path`` is read by the driver
    program, and the vocabulary (about a megabyte) is broadcast. With any
    ``pattern``, a space after another character than white space must begin a
    match, and matches must not depend on what stands before them.
    """
    with open(rank_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches):
        return encode_batches(ranks.value, pattern, batches)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary, decoded binary")


def token_digests(spark, folder: str, rank_path: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document in ``folder``.

    ``rank_path`` defaults to the multilingual vocabulary in the folder named
    by the environment variable ``TOKENIZER_DIR``.
    """
    ship_package(spark)
    rank_path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), rank_path)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
