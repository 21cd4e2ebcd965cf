"""Byte-level BPE: whole texts to token ids and back to bytes."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.llm.words import map_rows

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary's texts are split before merging: contractions, words, numbers
#: and other signs with the space before them, and white space.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512


def rank_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


@cache
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=_ranks(path),
                             special_tokens={})


@cache
def _tokens(path: str) -> pa.Array:
    """The bytes of each id; an id without a token has none."""
    ranks = _ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def seam(text: str, at: int, overlap: int) -> int:
    """The first pre-token boundary from ``at`` on that two starting points agree on.

    The pattern looks only forward, so two scans that meet at one boundary stay together.
    One scan starts at ``at``, the other ``overlap`` characters before it.  While they do not
    meet inside the window, as in one very long word, the window grows to the text's end.
    """
    split = regex.compile(PATTERN)
    reach = overlap
    while at + reach < len(text):
        # What touches the window's end may be cut short, so it gives no boundary.
        end = at + reach
        early = {m.end() for m in split.finditer(text, max(0, at - overlap), end) if m.end() > at}
        late = (m.end() for m in split.finditer(text, at, end))
        if (met := next((b for b in late if b in early and b < end - 1), None)) is not None:
            return met
        reach *= 4
    return len(text)


def pieces(text: str, chunk: int, overlap: int) -> Iterator[str]:
    """Cut a text at seams about ``chunk`` characters apart; joined they are the text."""
    start = 0
    while start < len(text):
        end = seam(text, start + chunk, overlap) if start + chunk < len(text) else len(text)
        yield text[start:end]
        start = end


def encode(docs: DataFrame, ranks: str, chunk: int = CHUNK_CHARS,
           overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids of each document: columns doc_id and ids.

    Texts longer than ``chunk`` are cut where pre-token boundaries resynchronise, and their
    pieces spread over the cluster and joined again, so one very long text does not hold
    up a task.  NULL texts count as empty and have no ids.  Special tokens are plain text.
    Repeated rows each give a row; other columns of ``docs`` are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def whole(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoding = _encoding(ranks)
        for doc_id, text in rows:
            yield doc_id, np.array(encoding.encode_ordinary(text.decode()), np.int32)

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, key, text in rows:
            for part, piece in enumerate(pieces(text.decode(), chunk, overlap)):
                yield doc_id, key, part, piece

    def piece_ids(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoding = _encoding(ranks)
        for doc_id, key, part, text in rows:
            yield doc_id, key, part, np.array(encoding.encode_ordinary(text.decode()), np.int32)

    short = map_rows(texts.where(F.length("text") <= chunk), whole, "doc_id long, ids array<int>",
                     batch_rows=500)
    # Repeated rows share a key; their count brings them back after the pieces are joined.
    long = texts.where(F.length("text") > chunk).select(
        "doc_id", F.xxhash64("text", F.length("text")).alias("key"), "text")
    cuts = map_rows(long, cut, "doc_id long, key long, part int, text string", batch_rows=50)
    parts = map_rows(cuts.repartition("doc_id", "key", "part"), piece_ids,
                     "doc_id long, key long, part int, ids array<int>", batch_rows=50)
    joined = parts.groupBy("doc_id", "key").agg(
        F.array_sort(F.collect_set(F.struct("part", "ids"))).alias("parts"),
        F.sum((F.col("part") == 0).cast("int")).alias("copies"))
    return short.unionByName(joined.select(
        "doc_id", F.flatten("parts.ids").alias("ids"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy"))


def decode(ids: Column, ranks: str) -> Column:
    """The bytes that token ids stand for; NULL ids give NULL."""

    @F.arrow_udf("binary")
    def joined(lists: pa.Array) -> pa.Array:
        tokens = _tokens(ranks)
        out = []
        for ids in lists:
            if not ids.is_valid:
                out.append(None)
                continue
            taken = tokens.take(ids.values)  # its data buffer holds the tokens end to end
            offsets = pa.Array.from_buffers(pa.int64(), len(taken) + 1, [None, taken.buffers()[1]])
            start, end = offsets[taken.offset].as_py(), offsets[taken.offset + len(taken)].as_py() \
                if len(taken) else 0
            out.append(taken.buffers()[2][start:end].to_pybytes() if len(taken) else b"")
        return pa.array(out, pa.binary())

    return joined(ids)


def documents_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode a folder's documents, decode the ids, and give digests of both."""
    ranks = rank_path()
    encoded = encode(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))
