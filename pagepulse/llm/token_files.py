"""Token-id files: one zstandard frame per document, with a shared dictionary and an offset index.

A file set is a folder with two Parquet tables.  ``dictionary`` holds one row
with the dictionary that was trained on serialized id arrays.  ``blocks``
holds the data in ascending order of ``doc_id``: ``payload`` is a run of
frames, ``frames`` says where each document's frame lies, and ``dictionary``
names the dictionary by its hash.  A reader of one short document fetches the
block whose ``first_doc`` and ``last_doc`` enclose it and expands one frame.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagepulse.llm import bpe

BLOCK_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
FRAME = "struct<doc_id:bigint,first_token:bigint,n_tokens:bigint,offset:bigint,length:bigint>"
BLOCKS = (
    f"shard int, block int, dictionary string, first_doc bigint, last_doc bigint, n_tokens bigint, frames array<{FRAME}>, "
    "payload binary"
)


class LibraryEncoder(bpe.BytePairCodec):
    """Whole texts encoded by the ``tokenizers`` library's model; each distinct pre-token is encoded once."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.model = Tokenizer.from_str(definition).model
        self.symbols = [symbol for symbol, _ in sorted(bpe.byte_symbols().items(), key=lambda s: s[1])]

    def encode_token(self, token: str) -> bytes:
        shown = "".join(map(self.symbols.__getitem__, token.encode()))
        return array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()


_encoders: dict[int, LibraryEncoder] = {}


def encoder_for(definition: str) -> LibraryEncoder:
    """One encoder per worker process, so that its cache serves the following tasks too."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = LibraryEncoder(definition)
    return _encoders[key]


def train_dictionary(docs: DataFrame, definition: str, sample: int = 2000, longest: int = 4000) -> bytes:
    """A dictionary from the ids of one piece of about ``sample`` documents, picked by hash.

    Texts of any length take part, each with up to ``longest`` characters from
    a place that the hash chooses.  The dictionary affects the size of the
    files, never their content.  Too few samples give an empty one.
    """
    pick = F.pmod(F.xxhash64("doc_id"), F.lit(max(docs.count(), 1)))
    begin = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - longest, F.lit(0)) + 1) + 1
    piece = F.substring("text", begin.cast("int"), F.lit(longest)).alias("text")
    rows = docs.where((F.length("text") > 0) & (pick < sample)).select(piece).limit(2 * sample).collect()
    tokenizer = Tokenizer.from_str(definition)
    samples = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch([r["text"] for r in rows])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = 2, level: int = 1) -> None:
    """Encode every whole text, append ``end_id`` and write the file set to the new folder ``path``.

    NULL texts count as empty and leave just the end id.  Rows come in
    ascending order of ``doc_id``, NULL ids first; rows that share an id are
    ordered by a hash of their text, and each keeps a frame of its own.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, definition)
    name = sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary string, data binary").coalesce(1).write.parquet(
        f"{path}/dictionary"
    )
    shared = spark.sparkContext.broadcast((definition, dictionary))  # one vocabulary file and DICTIONARY_BYTES

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        definition, dictionary = shared.value
        encode = encoder_for(definition).packed
        end = array("I", [end_id]).tobytes()
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(level=level, dict_data=trained).compress
        shard = TaskContext.get().partitionId()
        frames, payload, size, tokens, block = [], [], 0, 0, 0

        def flush() -> pd.DataFrame:
            ids = [f[0] for f in frames]
            row = (shard, block, name, ids[0], ids[-1], sum(f[2] for f in frames), frames, b"".join(payload))
            out = pd.DataFrame([row], columns=[c.split()[0] for c in BLOCKS.replace(FRAME, "").split(", ")])
            return out.astype({"first_doc": "Int64", "last_doc": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = encode(text) + end
                frame = compress(ids)
                frames.append((None if pd.isna(doc_id) else int(doc_id), tokens, len(ids) // 4, size, len(frame)))
                payload.append(frame)
                size += len(frame)
                tokens += len(ids) // 4
                if size >= BLOCK_BYTES:
                    yield flush()
                    frames, payload, size, block = [], [], 0, block + 1
        if frames:
            yield flush()

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInPandas(run, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def _starts(blocks: DataFrame) -> DataFrame:
    """``shard, start``: the number of ids in all earlier shards (one row per written task)."""
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))


def read_token_files(spark: SparkSession, path: str, digests_only: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` of every document, from the files alone.

    ``start`` counts the ids of all documents before it.  ``ids_crc32`` is the
    checksum of the ids as little-endian unsigned 32-bit integers.  With
    ``digests_only`` the ids themselves are left out.
    """
    stored = spark.read.schema("dictionary string, data binary").parquet(f"{path}/dictionary").first()
    shared = spark.sparkContext.broadcast(bytes(stored["data"]))
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    if not digests_only:
        schema += ", ids array<int>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trained = zstandard.ZstdCompressionDict(shared.value) if shared.value else None
        expand = zstandard.ZstdDecompressor(dict_data=trained).decompress
        for batch in batches:
            for start, frames, payload in zip(batch["start"], batch["frames"], batch["payload"]):
                rows = []
                for f in frames:
                    raw = expand(payload[f["offset"] : f["offset"] + f["length"]])
                    row = (f["doc_id"], start + f["first_token"], len(raw) // 4, crc32(raw))
                    rows.append(row if digests_only else (*row, np.frombuffer(raw, "<u4").astype(np.int32)))
                out = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
                yield out.astype({"doc_id": "Int64"})

    placed = blocks.join(F.broadcast(_starts(blocks)), "shard")
    return placed.select("start", "frames", "payload").mapInPandas(run, schema)
