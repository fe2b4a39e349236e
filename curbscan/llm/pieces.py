"""SentencePiece encoding and decoding as a weighted finite-state transducer.

A model file is compiled into three transducers. The normaliser marks spaces,
the piece transducer reads pieces off a letter tree, and the fallback spells
characters outside the vocabulary as bytes. Composed with a text they give a
lattice whose arcs are pieces; the encoding is its shortest path in the tropical
semiring, where weights along a path add up and the smallest total wins.

In a BPE model the merge order decides which pieces may follow each other: an arc
is open only if merging the text of its piece and the one before it gives back
just these two. Exactly one path then stays open for every text, the one that
merging the whole text would give.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbscan.llm.texts import with_text_columns
from curbscan.sources.tables import read_table

SPACE = "▁"
#: Piece types and the model type in SentencePiece model files.
_NORMAL, _BYTE, _BPE = 1, 6, 2
#: Entries that a worker's caches keep before they start afresh, and the longest section kept.
CACHE_ENTRIES, CACHED_LENGTH = 250_000, 48


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message; numbers of fixed size stay bytes."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        kind = key & 7
        if kind == 0:
            yield key >> 3, number()
        else:
            length = number() if kind == 2 else {1: 8, 5: 4}[kind]
            yield key >> 3, message[at:at + length]
            at += length


class _Sections(dict):
    """Encoded sections of texts, found by the transducer when first asked for."""

    def __init__(self, transducer: PieceTransducer):
        super().__init__()
        self.transducer, self.earlier = transducer, {}

    def __missing__(self, section: str) -> bytes:
        found = self.earlier.get(section)
        if found is None:
            found = self.encoded(section)
        if len(section) <= CACHED_LENGTH:
            # Sections still in use move on from the earlier half of the cache.
            if len(self) >= CACHE_ENTRIES // 2:
                self.earlier = self.copy()
                self.clear()
            self[section] = found
        return found

    def encoded(self, section: str) -> bytes:
        joined = self.transducer.joined
        cuts = [i for i in range(1, len(section)) if section[i - 1:i + 1] not in joined]
        if cuts:
            return b"".join([self[section[a:b]] for a, b in zip([0, *cuts], [*cuts, len(section)])])
        return np.array(self.transducer.shortest_path(section), np.int32).tobytes()


class PieceTransducer:
    """A SentencePiece BPE model compiled for encoding and decoding."""

    def __init__(self, model: bytes):
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes, self.texts = {}, []
        kind, normaliser = 1, {}
        for field, value in _fields(model):
            if field == 1:
                self._add_piece(dict(_fields(value)))
            elif field == 2:
                kind = dict(_fields(value)).get(3, 1)
            elif field == 3:
                normaliser = dict(_fields(value))
        # Character map, dummy prefix, removal of extra spaces, escaping of spaces.
        if kind != _BPE or len(self.bytes) != 256 or normaliser.get(2) or (
                normaliser.get(3, 1), normaliser.get(4, 1), normaliser.get(5, 1)) != (1, 0, 1):
            raise ValueError("need a BPE model with byte fallback and no character normalisation")
        self.tree: dict = {}
        for piece in self.ids:
            node = self.tree
            for letter in piece:
                node = node.setdefault(letter, {})
            node[""] = piece
        # No piece has a mark after another character, a line break, or letters beside other
        # characters, so a text can be cut there.
        self.cut = re.compile(rf"{SPACE}*(?:[^\W\d_¹²³]+|(?:[\d_¹²³]|[^\w{SPACE}\n])+)|{SPACE}+|\n")
        if any(self.cut.fullmatch(p) is None for p in self.ids):
            raise ValueError("pieces that span words are not supported")
        #: Characters that stand side by side in some piece; a section can be cut between all others.
        self.joined = {p[i:i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.sections = _Sections(self)
        self.open: dict[tuple[str, str], bool] = {}
        self.ends: dict[str, tuple[list, list] | None] = {}

    def _add_piece(self, piece: dict) -> None:
        text, kind = piece[1].decode(), piece.get(3, _NORMAL)
        shown = ""
        if kind == _BYTE:
            byte = int(text[3:5], 16)
            self.bytes[byte] = len(self.texts)
            # Bytes above 127 travel as surrogates until a whole text is decoded.
            shown = chr(byte) if byte < 128 else chr(0xDC00 + byte)
        elif kind == _NORMAL:
            self.ids[text], self.scores[text] = len(self.texts), struct.unpack("<f", piece.get(2, bytes(4)))[0]
            shown = text.replace(SPACE, " ")
        self.texts.append(shown)

    def piece_ends(self, piece: str) -> tuple[list, list] | None:
        """The parts that stand at a piece's left and right end while it is merged from characters.

        Each comes with the score of the merge that takes it up. None if merging
        the piece's text doesn't give the piece.
        """
        parts, left, right = list(piece), [], []
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                return None
            i = scores.index(best)
            if i == 0:
                left.append((parts[0], best))
            if i == len(parts) - 2:
                right.append((parts[-1], best))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [*left, (piece, -np.inf)], [*right, (piece, -np.inf)]

    def _is_open(self, before: str, piece: str) -> bool:
        """Whether merging leaves ``piece`` after ``before``: no merge across their border comes first.

        Of equal merges the leftmost comes first.
        """
        for text in (before, piece):
            if text not in self.ends:
                self.ends[text] = self.piece_ends(text)
        if not before or not self.ends[before] or not self.ends[piece]:
            return not before and self.ends[piece] is not None
        scores = self.scores
        return not any((score := scores.get(a + b)) is not None and score > a_taken and score >= b_taken
                       for a, a_taken in self.ends[before][1] for b, b_taken in self.ends[piece][0])

    def shortest_path(self, section: str) -> list[int]:
        """Ids along the best path of the lattice between a section's start and end.

        Every arc weighs the same and one open path leads to any position, so the
        first one found to the end is the best. Long arcs are tried first.
        """
        known, tree, ids, length = self.open, self.tree, self.ids, len(section)
        if len(known) > CACHE_ENTRIES:
            known.clear()
        # The piece that ends at each position reached, and the arcs still to try.
        last, arcs, at, before = {}, [], 0, ""
        while at < length:
            node, end = tree.get(section[at]), at + 1
            if node is None or "" not in node:
                arcs.append((end, (before, section[at])))
            while node is not None:
                if "" in node:
                    arcs.append((end, (before, node[""])))
                if end == length:
                    break
                node, end = node.get(section[end]), end + 1
            is_open = False
            while not is_open:
                at, pair = arcs.pop()
                is_open = known.get(pair)
                if is_open is None:
                    is_open = known[pair] = self._is_open(*pair)
            last[at] = before = pair[1]
        pieces = []
        while at:
            pieces.append(last[at])
            at -= len(last[at])
        found: list[int] = []
        for piece in reversed(pieces):
            found += [ids[piece]] if piece in ids else [self.bytes[b] for b in piece.encode()]
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a text, without begin or end; none for a null or empty text."""
        if not text:
            return np.empty(0, np.int32)
        marked = (" " + text).replace(" ", SPACE)
        return np.frombuffer(b"".join(map(self.sections.__getitem__, self.cut.findall(marked))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that piece ids spell; bytes that aren't UTF-8 become replacement characters."""
        text = "".join(map(self.texts.__getitem__, ids.tolist()))
        return text.removeprefix(" ").encode("utf-8", "surrogateescape").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _transducer(model: bytes) -> PieceTransducer:
    """The transducer of the model last used, kept with its caches as long as the worker."""
    return PieceTransducer(model)


def _compiled(docs: DataFrame, model_path: str):
    """A function that gives each task its transducer."""
    with open(model_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    return lambda: _transducer(shared.value)


def with_piece_ids(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """``docs`` with the SentencePiece ids of each whole text.

    They equal the library's own. Null and empty texts have no ids. Rows are
    encoded one by one, so repeated rows and null keys need no care; an input
    column called ``ids_col`` is replaced.
    """
    compiled = _compiled(docs, model_path)

    def make():
        encode = compiled().encode
        return lambda text: {ids_col: encode(text)}

    return with_text_columns(docs, text_col, StructType.fromDDL(f"`{ids_col}` array<int>"), make)


def with_decoded_text(docs: DataFrame, model_path: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text spelled by each row's ids; a null list gives a null text, null ids in a list none.

    Every text comes back as it was, but for the character U+2581, which stands
    for a space in pieces and returns as one.
    """
    compiled = _compiled(docs, model_path)

    def make():
        decode = compiled().decode
        return lambda ids: {text_col: None if ids is None else decode(ids)}

    return with_text_columns(docs, ids_col, StructType.fromDDL(f"`{text_col}` string"), make)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them.

    ``tokenizer_dir`` defaults to the folder named by TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = with_piece_ids(read_table(spark, data_dir, "documents").select("doc_id", "text"), path).drop("text")
    return with_decoded_text(encoded, path).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "decoded")
