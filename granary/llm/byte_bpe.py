"""Byte-level BPE encoding by a lazily built transducer, and streaming decode.

Two tokens may stand side by side exactly if merging their joined bytes gives
them back, and a row of tokens is the encoding of its bytes exactly if all
neighbours may.  That makes a transducer with the last token as its state: a
move reads the bytes of a token that may follow and emits it.  One path only
leads to each place of a piece, so reading it once from left to right settles
the state at every place, and the end tells which path was the right one.  Moves
are worked out when a text first needs them: whether the state allows a token that
the bytes ahead begin with, which are never more than the longest token has.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
import sys
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.sources.files import read_source

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# How the tokenizer splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts of ASCII characters only, which Python's own matcher splits
# several times faster.
ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
# Cached pieces and moves are dropped beyond these numbers and built again when
# needed; results do not depend on them.
MAX_PIECES = 300_000
MAX_MOVES = 500_000
DECODE_TOKENS = 65_536
TOKEN = -1


class MergeTransducer:
    """Encodes pieces of text by the merge ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.no_rank = max(ranks.values()) + 1
        self.halves: dict[int, tuple[int, int] | None] = {rank: None for token, rank in ranks.items() if len(token) == 1}
        # Bytes lead from node to node; a token that ends at a node is under TOKEN.
        self.root: dict[int, dict | int] = {}
        for token, rank in ranks.items():
            node = self.root
            for byte in token:
                node = node.setdefault(byte, {})
            node[TOKEN] = rank
        self.longest = max(map(len, ranks))
        self.start = self.no_rank  # the state before the first token
        self.states: dict[int, dict[int, bool]] = {}
        self.known_moves = 0

    def _split(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge completes this one when its bytes are
        merged lowest rank first, leftmost first; none for a single byte."""
        if token in self.halves:
            return self.halves[token]
        piece, rank, none = self.tokens[token], self.ranks.get, self.no_rank
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 2:
            costs = [rank(a + b, none) for a, b in pairwise(parts)]
            best = min(costs)
            if best >= token:
                raise ValueError(f"token {token} is not made of tokens with lower ranks")
            at = costs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        self.halves[token] = halves = (self.ranks[parts[0]], self.ranks[parts[1]])
        return halves

    def _fits(self, left: int, right: int) -> bool:
        """Whether no merge would have joined the two tokens on the way.  Undoing
        merges from the last to the first shows which parts of them ever met;
        two that met join if their merge ranks before the next one of either."""
        fits, a, b, next_a, next_b = True, left, right, self.no_rank, self.no_rank
        while left != self.start:
            joined = self.ranks.get(self.tokens[a] + self.tokens[b], self.no_rank)
            # Of equal merges the leftmost comes first.
            if joined < next_a and joined <= next_b:
                fits = False
                break
            halves_a, halves_b = self._split(a), self._split(b)
            if halves_b and (b >= a or not halves_a):
                next_b, b = b, halves_b[0]
            elif halves_a:
                next_a, a = a, halves_a[1]
            else:
                break
        self.states[left][right] = fits
        self.known_moves += 1
        return fits

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is itself a token stays whole."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if self.known_moves > MAX_MOVES:
            self.states, self.known_moves = {}, 0
        states, root = self.states, self.root
        reached: list[int | None] = [None] * (len(piece) + 1)
        reached[0] = self.start
        for at in range(len(piece)):
            last, node, end = reached[at], root, at
            moves = states.get(last)
            if moves is None:
                moves = states[last] = {}
            for byte in piece[at:at + self.longest]:
                if byte not in node:
                    break
                node = node[byte]
                end += 1
                if reached[end] is None and TOKEN in node:
                    token = node[TOKEN]
                    fits = moves.get(token)
                    if self._fits(last, token) if fits is None else fits:
                        reached[end] = token
        out, at = [], len(piece)
        while at:
            out.append(reached[at])
            at -= len(self.tokens[reached[at]])
        return out[::-1]


def packed(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


class TextEncoder:
    """Splits texts and encodes each piece, keeping the ids of frequent ones."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = MergeTransducer(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.split_ascii = re.compile(ASCII_PATTERN, re.ASCII).findall
        self.pieces: dict[str, bytes] = {}

    def __call__(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        text = text or ""
        known, found = self.pieces, (self.split_ascii if text.isascii() else self.split)(text)
        for piece in set(found).difference(known):
            known[piece] = packed(self.transducer.encode(piece.encode()))
        ids = b"".join(map(known.__getitem__, found))
        if len(known) > MAX_PIECES:
            for piece in list(islice(known, MAX_PIECES // 2)):
                del known[piece]
        return ids


class StreamDecoder:
    """Turns token ids into text as they come.  Bytes of a character whose end
    is still missing wait for the next ids; bytes that are no UTF-8 become
    U+FFFD."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int], final: bool = False) -> str:
        return self.machine.decode(b"".join(map(self.tokens.__getitem__, ids)), final)


@lru_cache(maxsize=2)
def _codec(lines: bytes) -> tuple[TextEncoder, dict[int, bytes]]:
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
    encoder = TextEncoder(ranks)
    return encoder, encoder.transducer.tokens


def _mapper(make: Callable[[], Callable], kind: pa.DataType):
    """Replace the last column by ``make()``'s function of it, a few rows at a
    time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = make()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                last = pa.array([change(x.as_py()) for x in part.column(part.num_columns - 1)], kind)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], last], schema=pa.schema(
                    [*list(part.schema)[:-1], pa.field(part.schema.names[-1], kind)]))
    return run


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, token_ids)`` per row: the ids of the whole text as
    little-endian unsigned 32-bit integers, without special tokens.  Null and
    empty texts have none; keys may be null or repeat."""
    return (docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("token_ids"))
                .mapInArrow(_mapper(lambda: _codec(ranks)[0], pa.binary()), "doc_id bigint, token_ids binary"))


def _text_of(ranks: bytes):
    def make():
        tokens = _codec(ranks)[1]

        def decode(packed: bytes | None) -> str:
            ids, stream = np.frombuffer(packed or b"", "<u4"), StreamDecoder(tokens)
            return "".join([stream.feed(ids[at:at + DECODE_TOKENS].tolist())
                            for at in range(0, len(ids), DECODE_TOKENS)]) + stream.feed([], True)
        return decode
    return make


def decode_texts(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encode_texts``' result with a further column ``text``, decoded from
    the ids."""
    both = encoded.select("doc_id", "token_ids", F.col("token_ids").alias("text"))
    return both.mapInArrow(_mapper(_text_of(ranks), pa.string()), "doc_id bigint, token_ids binary, text string")


def recode_texts(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``decode_texts`` of ``encode_texts`` in one pass, so that ids are decoded
    by the worker that made them."""
    encode, decode = _mapper(lambda: _codec(ranks)[0], pa.binary()), _mapper(_text_of(ranks), pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encode(batches)
        return decode(pa.RecordBatch.from_arrays([*b.columns, b.column(1)], names=["doc_id", "token_ids", "text"])
                      for b in encoded)
    return (docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("token_ids"))
                .mapInArrow(run, "doc_id bigint, token_ids binary, text string"))


def token_round_trip(spark, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of ids and text."""
    done = recode_texts(read_source(spark, sf_dir, "documents"), read_ranks())
    return done.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
