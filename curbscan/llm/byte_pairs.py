"""Byte-pair encoding and decoding of whole texts.

A text is cut into pre-tokens, and each is encoded by dynamic programming over
its prefixes. Merging has a property that makes this exact: the last token of a
prefix is unique, and a sequence of tokens is the encoding of its text if and only
if each pair of neighbours is the encoding of theirs. So for every prefix the
vocabulary entries that end there are found with a suffix automaton, and the one
that is compatible with the last token before it is stored. Following these back
from the end gives the ids, in time linear in the text.

Ids travel as binary: four little-endian bytes for each, the layout that token
files for training have.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from curbscan.llm.texts import with_text_columns
from curbscan.sources.tables import read_table

#: Pre-tokens of byte-level tokenizers: English clitics, words, numbers, other characters, white space.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pre-tokens that a worker keeps, the first ones it meets, and the longest one it keeps.
CACHE_ENTRIES, CACHED_LENGTH = 200_000, 64
_NEVER = 1 << 62


def byte_characters() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in
    ascending order for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {**{chr(b): b for b in printable}, **{chr(256 + i): b for i, b in enumerate(others)}}


class _PackedIds(dict):
    """Packed ids by pre-token; those not met before are encoded, and kept unless long."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, pre_token: str) -> bytes:
        ids = self.encode(pre_token)
        ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(pre_token) <= CACHED_LENGTH and len(self) < CACHE_ENTRIES:
            self[pre_token] = ids
        return ids


class BytePairs:
    """Encodes and decodes texts under a byte-level BPE tokenizer definition (JSON).

    What only encoding needs is built when the first text is encoded.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        split, model = spec.get("pre_tokenizer") or {}, spec["model"]
        if (split.get("type") != "ByteLevel" or not split.get("use_regex", True) or split.get("add_prefix_space")
                or spec.get("normalizer") or model.get("type") != "BPE" or model.get("ignore_merges")):
            raise ValueError("needs a byte-level BPE tokenizer without normalizer or prefix space")
        byte = byte_characters()
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.texts = {i: bytes(map(byte.__getitem__, t)) for t, i in vocab.items() if t not in self.special}
        self.texts.update((i, t.encode()) for t, i in self.special.items())
        # With a token for every byte, every prefix has an encoding.
        if len({t for t in self.texts.values() if len(t) == 1}) < 256:
            raise ValueError("the vocabulary lacks some bytes")
        self.cut = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.definition, self.packed = definition, None

    def _prepare(self) -> None:
        import ahocorasick
        model = json.loads(self.definition)["model"]
        vocab = model["vocab"]
        #: Each merge's rank by its pair, and each merged token's parts and rank.
        self.rank, self.parts = {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocab[left], vocab[right]
            self.rank[pair] = rank
            self.parts[vocab[left + right]] = (*pair, rank)
        self.endings = ahocorasick.Automaton()
        for i, text in self.texts.items():
            if i not in self.special.values() and (len(text) == 1 or i in self.parts):
                self.endings.add_word(text.decode("latin-1"), (i, len(text)))
        self.endings.make_automaton()
        self.compatible = lru_cache(1 << 16)(self._compatible)
        #: Characters met so far that have a category in Unicode.
        self.assigned: set[str] = set()
        self.packed = _PackedIds(self.token_ids)

    def _compatible(self, left: int, right: int) -> bool:
        """Does the text of two tokens, one after the other, encode to just these two?

        It doesn't if the piece at the end of ``left`` and the one at the start of
        ``right`` merge while both exist. This goes back through the merges that
        built the two tokens, latest first. Of equal merges the leftmost comes first.
        """
        left_ends = right_ends = _NEVER
        while True:
            merged = self.rank.get((left, right), _NEVER)
            if merged < left_ends and merged <= right_ends and merged != _NEVER:
                return False
            _, last, left_born = self.parts.get(left, (0, 0, -1))
            first, _, right_born = self.parts.get(right, (0, 0, -1))
            if left_born < 0 and right_born < 0:
                return True
            if left_born >= right_born:
                left, left_ends = last, left_born
            else:
                right, right_ends = first, right_born

    def token_ids(self, pre_token: str) -> list[int]:
        """The ids of one pre-token."""
        # The automaton takes text, so each byte is passed as the character of its value.
        text = pre_token if pre_token.isascii() else pre_token.encode().decode("latin-1")
        tokens, starts, compatible, done = [0] * (len(text) + 1), [0] * (len(text) + 1), self.compatible, -1
        for end, (token, length) in self.endings.iter(text):
            if end != done:  # no token found yet that ends here
                start = end + 1 - length
                if not start or compatible(tokens[start], token):
                    tokens[end + 1], starts[end + 1], done = token, start, end
        ids, at = [], len(text)
        while at:
            ids.append(tokens[at])
            at = starts[at]
        return ids[::-1]

    def _pre_tokens(self, text: str) -> list[str]:
        if text.isascii() or self.assigned.issuperset(text):
            return PRE_TOKEN.findall(text)
        found = {c for c in set(text) if unicodedata.category(c) != "Cn"}
        self.assigned |= found
        if found.issuperset(text):
            return PRE_TOKEN.findall(text)
        # Versions of Unicode differ in the characters they know, so the tokenizer's own library decides.
        from tokenizers import pre_tokenizers
        spans = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return [text[a:b] for _, (a, b) in spans]

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.packed.__getitem__, self._pre_tokens(text)))

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; a special string in it is one token."""
        if not text:
            return b""
        if self.packed is None:
            self._prepare()
        parts, at = [], 0
        for found in self.cut.finditer(text) if self.cut else ():
            parts += self._plain(text[at:found.start()]), self.special[found[0]].to_bytes(4, "little")
            at = found.end()
        return b"".join(parts) + self._plain(text[at:])

    def decode(self, ids: bytes | None) -> str | None:
        """The text of packed ids; bytes that are no valid UTF-8 become U+FFFD, unknown ids nothing."""
        if ids is None:
            return None
        ids = np.frombuffer(ids, "<u4").tolist()
        try:
            text = b"".join(map(self.texts.__getitem__, ids))
        except KeyError:
            text = b"".join([self.texts.get(i, b"") for i in ids])
        return text.decode("utf-8", "replace")


def _with_coder(df: DataFrame, tokenizer_path: str, column: str, out: str, kind, method: str) -> DataFrame:
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    # A worker keeps its copy of the broadcast from task to task, and in it the coder once built.
    shared = df.sparkSession.sparkContext.broadcast((definition, {}))

    def make():
        definition, built = shared.value
        if not built:
            built["coder"] = BytePairs(definition)
        function = getattr(built["coder"], method)
        return lambda value: {out: function(value)}

    return with_text_columns(df, column, StructType().add(out, kind), make)


def with_token_ids(docs: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the packed ids of each whole text.

    Ids equal the tokenizer library's for any text, with special strings inside
    texts recognised and none added. A null or empty text has no ids (zero
    bytes). Rows are encoded one by one, so repeated rows and null keys need no
    care; an input column called ``ids_col`` is replaced.
    """
    return _with_coder(docs, tokenizer_path, text_col, ids_col, BinaryType(), "encode")


def with_decoded_text(docs: DataFrame, tokenizer_path: str, ids_col: str = "token_ids",
                      text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of each row's packed ids; null ids give null."""
    return _with_coder(docs, tokenizer_path, ids_col, text_col, StringType(), "decode")


def document_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and checksum of every document's token ids, and the checksum of the text they decode to.

    ``tokenizer_dir`` defaults to the folder named by TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = with_token_ids(read_table(spark, data_dir, "documents").select("doc_id", "text"), path).drop("text")
    return with_decoded_text(ids, path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
