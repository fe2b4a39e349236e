"""Token counts of whole texts under a byte-level BPE tokenizer.

Such a tokenizer never merges across a space that begins a word, so a text can
be cut there into pre-tokens whose lengths add up to the text's. Lengths come
from two tiers on the map side: a broadcast table of frequent pre-tokens, and a
cache in each Python worker that the tokenizer fills for the rest. No pre-token
is shuffled.

The broadcast table is read off the tokenizer's vocabulary, whose entries are
the strings that were most frequent in its training text. Its size is therefore
bounded by the vocabulary, whatever the size of the corpus.
"""

from __future__ import annotations

import json
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from curbscan.llm.texts import with_text_columns
from curbscan.sources.tables import read_table

#: Unicode's white space characters.
_WHITE = "\t-\r \x85\xa0  -     　"
#: A space with white space on both sides, at which a text must not be cut.
_INNER_SPACE = re.compile(f"[{_WHITE}] [{_WHITE}]")
#: Every other space.
_CUT = re.compile(f" (?:(?<=[^{_WHITE}] )|(?=[^{_WHITE}]))")
#: Entries kept by a worker's cache before it starts afresh, and the longest pre-token it keeps.
CACHE_ENTRIES, CACHED_LENGTH = 500_000, 64


def _tokenizer(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def _special_strings(definition: str) -> list[str]:
    """Strings that the tokenizer takes as one token each; rejects tokenizers of another kind."""
    spec = json.loads(definition)
    split = spec.get("pre_tokenizer") or {}
    if (split.get("type") != "ByteLevel" or not split.get("use_regex", True) or split.get("add_prefix_space")
            or spec.get("normalizer")):
        raise ValueError("token counts need a byte-level BPE tokenizer without normalizer or prefix space")
    return [t["content"] for t in spec.get("added_tokens") or []]


def frequent_lengths(definition: str) -> dict[str, int]:
    """Token length of each vocabulary entry that begins with a space, keyed without it."""
    tokenizer = _tokenizer(definition)
    entries = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())])
    found = [e[1:] for e in dict.fromkeys(entries) if re.fullmatch(f" [^{_WHITE}�]+", e)]
    return dict(zip(found, map(len, tokenizer.encode_batch([" " + e for e in found], add_special_tokens=False))))


class PreTokenLengths:
    """Counts tokens of texts from the frequent table, a cache and the tokenizer."""

    def __init__(self, definition: str, frequent: dict[str, int], cache: dict[str, int]):
        self.tokenizer = _tokenizer(definition)
        self.special = _special_strings(definition)
        self.frequent, self.cache = frequent, cache

    def _encoded(self, misses: list[str]) -> dict[str, int]:
        found = dict(zip(misses, map(len, self.tokenizer.encode_batch(
            [" " + m for m in misses], add_special_tokens=False))))
        if len(self.cache) + len(found) > CACHE_ENTRIES:
            self.cache.clear()
        self.cache.update((t, n) for t, n in found.items() if len(t) <= CACHED_LENGTH)
        return found

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        first, *rest = _CUT.split(text) if _INNER_SPACE.search(text) else text.split(" ")
        total = len(self.tokenizer.encode(first, add_special_tokens=False))
        frequent, cache = self.frequent.get, self.cache.get
        lengths = [frequent(t) or cache(t) for t in rest]
        if None not in lengths:
            return total + sum(lengths)
        found = self._encoded(list({t for t, n in zip(rest, lengths) if n is None}))
        return total + sum(found[t] if n is None else n for t, n in zip(rest, lengths))


def with_token_counts(docs: DataFrame, tokenizer_path: str, text_col: str = "text",
                      count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text.

    The tokenizer file is read once, where the job is started. Counts equal the
    tokenizer's own for any text, with its special strings recognised inside
    texts and none added. A null or empty text has 0 tokens. Rows are counted
    one by one, so repeated rows and null keys need no care; an input column
    called ``count_col`` is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    # A worker keeps its copy of the broadcast from task to task, so the last
    # part, empty at first, serves as the worker's cache.
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(definition), {}))

    def make():
        count = PreTokenLengths(*shared.value).count
        return lambda text: {count_col: count(text)}

    return with_text_columns(docs, text_col, StructType().add(count_col, LongType()), make)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``tokenizer_dir`` defaults to the folder named by TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, path).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
