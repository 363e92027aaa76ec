"""Byte-level BPE: encode whole texts to token ids and decode ids back to text.

Encoding merges the symbols of each pre-token with a priority queue of merge
ranks over a doubly linked symbol list; queue entries whose pair no longer
exists are skipped when they surface.  Decoding concatenates vocabulary
strings.  Words repeat, so every task keeps a bounded cache of encoded pieces.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, as the split pattern's \s reads them.
WHITESPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^S\p{L}\p{N}]+|[S]+(?![^S])|[S]+".replace("S", WHITESPACE)
)
BLANK_AFTER_SPACE = re.compile(f" [{WHITESPACE}]").search
AT_OPENING_SPACE = regex.compile(f"(?: (?=[^{WHITESPACE}]))?(?:[^ ]| (?![^{WHITESPACE}]))+").findall

# Columns that can be asked for beside the digests.
OUTPUTS = {"ids": "array<int>", "decoded": "string"}

# Entries of each cache generation; two generations are kept.
CACHED_PIECES = 700_000
# Longer pieces are rare and would fill the cache with text.
CACHED_PIECE_CHARS = 64

# A queue entry is one integer: merge rank, merged symbol, place in the symbol list.
ID_BITS, PLACE_BITS = 24, 40
ID_MASK, PLACE_MASK = (1 << ID_BITS) - 1, (1 << PLACE_BITS) - 1


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def pieces(text: str) -> list[str]:
    """Cut ``text`` before every space that a visible character follows.

    Such a space always opens a pre-token, so the pieces can be encoded on
    their own and looked up by their text.
    """
    if text.endswith(" ") or BLANK_AFTER_SPACE(text):
        return AT_OPENING_SPACE(text)
    head, *rest = text.split(" ")
    opened = [" " + part for part in rest]
    return [head, *opened] if head else opened


class Cache(dict):
    """Encoded texts, as packed 32-bit ids, by their text.

    When it is full, the entries become the old generation, from which those
    still in use are taken over; the rest is forgotten with the next change.
    """

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute
        self.old: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        ids = self.old.get(text)
        if ids is None:
            ids = self.compute(text)
        if len(text) <= CACHED_PIECE_CHARS:
            if len(self) >= CACHED_PIECES:
                self.old = dict(self)
                self.clear()
            self[text] = ids
        return ids


class BytePairCodec:
    """Encoder and decoder for one byte-level BPE vocabulary in the ``tokenizers`` JSON format."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        to_byte = byte_symbols()
        self.strings = {i: bytes(to_byte[c] for c in s) for s, i in vocab.items()}
        self.byte_ids = [0] * 256
        for char, byte in to_byte.items():
            self.byte_ids[byte] = vocab[char]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings |= {i: s.encode() for s, i in self.special.items()}
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = rank << ID_BITS | vocab[left + right]
        self.at_special = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
            if self.special
            else None
        )
        self.cache = Cache(self.encode_piece)

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge neighbouring symbols, lowest rank first and leftmost among equals, until no merge applies."""
        find, end = self.merges.get, len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [found << PLACE_BITS | i for i, found in enumerate(map(find, zip(symbols, symbols[1:]))) if found]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i, found = entry & PLACE_MASK, entry >> PLACE_BITS
            j = after[i]
            # stale: one side of the pair was merged into something else meanwhile
            if j >= end or find((symbols[i], symbols[j])) != found:
                continue
            symbols[i] = merged = found & ID_MASK
            symbols[j] = -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if found := find((merged, symbols[k])):
                    heappush(queue, found << PLACE_BITS | i)
            if (h := before[i]) >= 0 and (found := find((symbols[h], merged))):
                heappush(queue, found << PLACE_BITS | h)
        return [s for s in symbols if s >= 0]

    def encode_token(self, token: str) -> bytes:
        return array("I", self.merge([self.byte_ids[b] for b in token.encode()])).tobytes()

    def encode_piece(self, piece: str) -> bytes:
        # A space and letters are one pre-token, and a mark after them is another.
        if piece[1:].isalpha() and piece[0] == " ":
            return self.encode_token(piece)
        if piece[-1] in ".,:;!?" and piece[1:-1].isalpha() and piece[0] == " ":
            return self.cache[piece[:-1]] + self.cache[piece[-1]]
        tokens = SPLIT.findall(piece)
        return self.encode_token(piece) if len(tokens) == 1 else b"".join(map(self.cache.__getitem__, tokens))

    def packed(self, text: str) -> bytes:
        """Token ids of the whole text as 32-bit integers; the strings of special tokens become their ids."""
        if self.at_special is None or not self.at_special.search(text):
            return b"".join(map(self.cache.__getitem__, pieces(text)))
        return b"".join(
            array("I", [self.special[part]]).tobytes()
            if part in self.special
            else b"".join(map(self.cache.__getitem__, pieces(part)))
            for part in self.at_special.split(text)
        )

    def encode(self, text: str) -> list[int]:
        return array("I", self.packed(text)).tolist()

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


def tokenizer_definition(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file's text; ``path`` defaults to ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


_codecs: dict[int, BytePairCodec] = {}


def codec_for(definition: str) -> BytePairCodec:
    """One codec per worker process, so that its cache serves the following tasks too."""
    key = hash(definition)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec(definition)
    return _codecs[key]


def encode_and_decode(docs: DataFrame, definition: str, outputs: Sequence[str] = ("ids", "decoded")) -> DataFrame:
    """Encode every whole text and decode its ids again.

    Gives ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas), ``decoded_sha256`` (of the decoded text in UTF-8) and, where
    ``outputs`` names them, ``ids`` (array of int) and ``decoded`` (string).
    NULL texts count as empty: no ids and an empty decoded text.  Repeated
    rows and repeated or NULL ids each give their own row; other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file, whatever the input
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    schema += "".join(f", {name} {OUTPUTS[name]}" for name in outputs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = codec_for(shared.value)
        decimal = {i: str(i) for i in codec.strings}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = codec.encode(text)
                decoded = codec.decode(ids)
                more = {"ids": np.array(ids, np.int32), "decoded": decoded} if outputs else {}
                rows.append(
                    (
                        doc_id,
                        len(ids),
                        sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                        sha256(decoded.encode()).hexdigest(),
                        *(more[name] for name in outputs),
                    )
                )
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
            yield out.astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(run, schema)
