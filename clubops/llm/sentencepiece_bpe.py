"""Encode and decode texts with a SentencePiece byte-pair model, whole batches of words at a time.

A text is cut where no piece of the vocabulary can join, which is at its words, so a word that
returns is merged only once. All new words of a batch then lie in one flat array of symbols. In each
round every word merges its best pair, the leftmost on ties, and words without a pair leave the
array. That is the order in which the SentencePiece library merges, so the ids are the same.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from clubops.llm.words import pieces as parts_of

SPACE = "▁"
#: Symbols above this are single characters without a piece; they are written as bytes.
UNKNOWN = 1 << 21
NONE = np.iinfo(np.int64).max
#: Words with more characters merge one by one from a queue, so their time grows with their length.
LONG = 200
#: Words that a task remembers.
REMEMBERED = 400_000


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("clubops-each-byte", _each_byte)


class PieceModel:
    """A byte-pair SentencePiece model, read from the bytes of its file."""

    def __init__(self, raw: bytes):
        self.raw = raw
        proto = sentencepiece_model_pb2.ModelProto.FromString(raw)
        spec, kinds = proto.normalizer_spec, proto.SentencePiece
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE:
            raise ValueError("the model is not a byte-pair model")
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError("the model changes characters or white space before it encodes")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces):
            raise ValueError("the model has pieces of its users or unused pieces")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        unknown = proto.trainer_spec.unk_surface.encode()
        self.surfaces = [
            p.piece.replace(SPACE, " ").encode()
            if p.type == kinds.NORMAL
            else bytes([int(p.piece[3:5], 16)])
            if p.type == kinds.BYTE
            else unknown * (p.type == kinds.UNKNOWN)
            for p in proto.pieces
        ]
        if len(self.bytes) != 256:
            raise ValueError("the model has no bytes to fall back on")
        # Equal scores tie, and the leftmost pair then goes first.
        best = {s: r for r, s in enumerate(sorted({p.score for p in proto.pieces}, reverse=True))}
        self.ranks = np.array([best[p.score] for p in proto.pieces], dtype=np.int64)
        self.known: dict[str, bytes] = {}

    def __reduce__(self):
        return PieceModel, (self.raw,)

    def symbol(self, char: str) -> int:
        return self.ids.get(char, UNKNOWN + ord(char))

    @cached_property
    def symbols(self) -> np.ndarray:
        """The symbol of every code point."""
        out = np.arange(0x110000, dtype=np.int64) + UNKNOWN
        for piece, i in self.ids.items():
            if len(piece) == 1:
                out[ord(piece)] = i
        return out

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """Every pair of symbols that makes a piece."""
        part = lambda text: self.symbol(text) if len(text) == 1 else self.ids.get(text)
        pairs = (
            (part(piece[:k]), part(piece[k:]), i)
            for piece, i in self.ids.items()
            for k in range(1, len(piece))
        )
        return {(a, b): i for a, b, i in pairs if a is not None and b is not None}

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """The merges as sorted keys, and the piece that each makes."""
        keys = np.array([(a << 22) | b for a, b in self.merges], dtype=np.int64)
        order = np.argsort(keys)
        return keys[order], np.array([*self.merges.values()], dtype=np.int64)[order]

    @cached_property
    def words(self) -> re.Pattern:
        """Spans that no merge crosses: spaces with the word after them, and line ends."""
        if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", piece, re.S) for piece in self.ids):
            return re.compile(r".+", re.S)
        return re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and piece of each pair as one number, or NONE."""
        keys, made = self.table
        wanted = (left << 22) | right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        piece = made[at]
        return np.where(keys[at] == wanted, (self.ranks[piece] << 22) | piece, NONE)

    def merge(self, words: list[str]) -> list[np.ndarray]:
        """The symbols that remain of each non-empty word."""
        code = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        symbol = self.symbols[code]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        pair = np.full(len(symbol), NONE)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pair[inside] = self.pairs(symbol[inside], symbol[inside + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff(np.append(starts, len(owner)))
            rank = pair >> 22
            best = np.minimum.reduceat(rank, starts)
            open_ = np.repeat(best != NONE >> 22, sizes)
            hits = np.flatnonzero((rank == np.repeat(best, sizes)) & open_)
            hits = hits[np.concatenate((hits[:1] >= 0, owner[hits[1:]] != owner[hits[:-1]]))]
            symbol[hits] = pair[hits] & (UNKNOWN * 2 - 1)
            keep = np.ones(len(symbol), dtype=bool)
            keep[hits + 1] = False
            if not open_.all():
                done.append((owner[~open_], symbol[~open_]))
                keep &= open_
            place = (np.cumsum(keep) - 1)[hits]
            symbol, owner, pair = symbol[keep], owner[keep], pair[keep]
            # Only the pairs on either side of a merged symbol are new.
            for left in (place[place > 0] - 1, place[place < len(symbol) - 1]):
                same = owner[left] == owner[left + 1]
                pair[left] = np.where(same, self.pairs(symbol[left], symbol[left + 1]), NONE)
            if len(symbol) and place[-1:] == len(symbol) - 1:
                pair[-1] = NONE
        owner = np.concatenate([o for o, _ in done])
        symbol = np.concatenate([s for _, s in done])
        order = np.argsort(owner, kind="stable")
        return np.split(symbol[order], np.cumsum(np.bincount(owner, minlength=len(words)))[:-1])

    def merge_long(self, word: str) -> np.ndarray:
        """The same merges for one word of any length, from a queue of its pairs."""
        symbol = self.symbols[[ord(c) for c in word]].tolist()
        after, before = [*range(1, len(word)), -1], [*range(-1, len(word) - 1)]
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else -1
            if j >= 0 and (made := self.merges.get((symbol[i], symbol[j]))) is not None:
                heapq.heappush(queue, (int(self.ranks[made]), i, symbol[i], symbol[j], made))

        for i in range(len(word)):
            offer(i)
        while queue:
            _, i, left, right, made = heapq.heappop(queue)
            j = after[i]
            if symbol[i] != left or j < 0 or symbol[j] != right:
                continue
            symbol[i], symbol[j], after[i] = made, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return np.array([s for s in symbol if s >= 0], dtype=np.int64)

    def spelled(self, symbols: np.ndarray) -> np.ndarray:
        """Ids of a word: characters without a piece become their bytes."""
        if len(symbols) and symbols.max() >= UNKNOWN:
            return np.array(
                [
                    i
                    for s in symbols.tolist()
                    for i in (
                        [s] if s < UNKNOWN else [self.bytes[b] for b in chr(s - UNKNOWN).encode()]
                    )
                ]
            )
        return symbols

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, without begin or end ids; an empty or null text has none."""
        spans = [
            self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts
        ]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set(chain.from_iterable(spans)).difference(self.known))
        short = [w for w in new if len(w) <= LONG]
        for word, symbols in zip(short, self.merge(short) if short else [], strict=True):
            self.known[word] = self.spelled(symbols).astype(np.int32).tobytes()
        for word in new:
            if len(word) > LONG:
                self.known[word] = self.spelled(self.merge_long(word)).astype(np.int32).tobytes()
        get = self.known.__getitem__
        return [np.frombuffer(b"".join(map(get, s)), dtype=np.int32) for s in spans]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that make no character become U+FFFD each."""
        text = b"".join(map(self.surfaces.__getitem__, ids.tolist()))
        if text[:1] == b" " and ids[0] != self.bytes[0x20]:  # the space that encoding puts first
            text = text[1:]
        return text.decode("utf-8", "clubops-each-byte")


def tokenize(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return (id, ids, decoded) for every row: the whole text's ids, and the text they decode to.

    A null or empty text has no ids and decodes to an empty text. Repeated rows, null ids and an
    empty table pass through as they are; other columns are not read. The driver reads the model
    file and sends it to the executors.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(PieceModel(file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in parts_of(texts):
                ids = known.encode(texts[part])
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = pa.array(np.concatenate(ids))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[part],
                        pa.ListArray.from_arrays(pa.array(offsets), flat),
                        pa.array([known.decode(x) for x in ids], pa.string()),
                    ],
                    ["id", "ids", "decoded"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, ids array<int>, decoded string"
    )
    return found.withColumnRenamed("id", id_col)


def token_digests(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: its number of ids, and SHA-256 of the ids (joined by commas) and decoded text."""
    return tokens.select(
        id_col,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
