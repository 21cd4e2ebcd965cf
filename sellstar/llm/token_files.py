"""Token ids in files: bit-packed blocks in ascending document order."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sellstar.llm.words import map_rows
from sellstar.session import scratch_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 1 << 20
CACHED_WORDS = 500_000
#: ids are packed in groups of so many, which fill whole 64-bit words at any width.
GROUP = 64

BLOCK_SCHEMA = """part int, block int, width int, n_ids long, doc_ids array<long>,
    lengths array<long>, packed binary"""


def pack(ids: np.ndarray, width: int) -> bytes:
    """Store each id in ``width`` bits; the last group is filled up with zeros."""
    groups = -(-len(ids) // GROUP)
    lanes = np.zeros(groups * GROUP, np.uint64)
    lanes[:len(ids)] = ids
    lanes = np.ascontiguousarray(lanes.reshape(groups, GROUP).T)
    packed = np.zeros((width, groups), "<u8")
    for lane in range(GROUP):
        word, shift = divmod(lane * width, 64)
        packed[word] |= lanes[lane] << np.uint64(shift)
        if shift + width > 64:
            packed[word + 1] |= lanes[lane] >> np.uint64(64 - shift)
    return np.ascontiguousarray(packed.T).tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """The ids at positions ``start`` to ``stop``; only their groups are read."""
    first, last = start // GROUP, -(-stop // GROUP)
    words = np.frombuffer(packed, "<u8")[first * width:last * width].reshape(-1, width).T
    ids = np.empty((GROUP, words.shape[1]), np.uint64)
    mask = np.uint64((1 << width) - 1)
    for lane in range(GROUP):
        word, shift = divmod(lane * width, 64)
        ids[lane] = words[word] >> np.uint64(shift)
        if shift + width > 64:
            ids[lane] |= words[word + 1] << np.uint64(64 - shift)
        ids[lane] &= mask
    return ids.T.ravel()[start - first * GROUP:stop - first * GROUP].astype("<u4")


class WordEncoder:
    """Ids of whole texts by way of their words.

    The tokenizer drops white space and never merges across it, so the ids of a text are
    those of its words in a row.  A word's ids are kept, as most words come again.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}

    def unknown(self, words: set[bytes]) -> list[bytes]:
        return [w for w in words if w not in self.known]

    def learn(self, words: set[bytes]) -> None:
        """Encode new words; a full stop or comma after a letter is a token of its own."""
        stems = {w[:-1] if w[-1:] in (b".", b",") and w[-2:-1].isalpha() else w for w in words}
        new = self.unknown(stems | {b".", b","})
        for word, found in zip(new, self.tokenizer.encode_batch_fast(
                [w.decode() for w in new], add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        for word in self.unknown(words):
            self.known[word] = self.known[word[:-1]] + self.known[word[-1:]]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        out = []
        for text in texts:
            words = text.lower().split()  # bytes: only A-Z and ASCII white space
            if missing := self.unknown(set(words)):
                if len(self.known) > CACHED_WORDS:
                    # Frequent words came first, so the oldest are worth keeping.
                    self.known = dict(islice(self.known.items(), CACHED_WORDS // 2))
                    missing = self.unknown(set(words))
                self.learn(set(missing))
            out.append(np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4"))
        return out


@cache
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_ids(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID,
              block_ids: int = BLOCK_IDS) -> None:
    """Encode whole texts and write their ids, each text's followed by ``end_id``.

    Documents lie in ascending order of doc_id (NULL first, repeated ids by text) over
    the files of ``path``/blocks.  A block holds whole documents, about ``block_ids`` ids, with
    its documents' lengths and its place in the order; ``path``/parts says how many ids lie
    before each part.  NULL texts count as empty.  Other columns are ignored.
    """
    vocabulary = Tokenizer.from_file(tokenizer).get_vocab_size(with_added_tokens=True)
    width = max(vocabulary - 1, end_id).bit_length()

    def blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4")
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0
        for batch in rows:
            for (doc_id, _), found in zip(batch, encoder.encode([t for _, t in batch]), strict=True):
                doc_ids.append(doc_id)
                ids.append(np.concatenate([found, end]))
                size += len(found) + 1
                if size >= block_ids:
                    yield block(part, number, doc_ids, ids, size)
                    doc_ids, ids, size, number = [], [], 0, number + 1
        if doc_ids:
            yield block(part, number, doc_ids, ids, size)

    def block(part: int, number: int, doc_ids: list, ids: list, size: int) -> tuple:
        return (part, number, width, size, doc_ids, [len(x) for x in ids],
                pack(np.concatenate(ids), width))

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    map_rows(ordered, blocks, BLOCK_SCHEMA, batch_rows=1, whole_task=True) \
        .write.parquet(f"{path}/blocks")
    parts = docs.sparkSession.read.parquet(f"{path}/blocks").groupBy("part").agg(
        F.sum("n_ids").alias("n_ids"))
    # One row for each task of the write, so one task can add them up.
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts.select("part", F.coalesce(before, F.lit(0)).alias("part_start")) \
        .write.parquet(f"{path}/parts")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read written ids back: doc_id, start (ids before the document) and ids.

    ``ids`` are little-endian unsigned 32-bit integers, with the end id.
    """

    def documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        for start, width, doc_ids, lengths, packed in rows:
            ends = np.cumsum(lengths)
            ids = unpack(packed, width, 0, int(ends[-1]))
            for doc_id, end, length in zip(doc_ids, ends.tolist(), lengths, strict=True):
                yield doc_id, start + end - length, ids[end - length:end].tobytes()

    blocks = spark.read.parquet(f"{path}/blocks")
    # Blocks before this one in its part; a part has one row for each million ids.
    earlier = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")
                                  .rowsBetween(Window.unboundedPreceding, -1))
    starts = (blocks.select("part", "block", F.coalesce(earlier, F.lit(0)).alias("before"))
              .join(spark.read.parquet(f"{path}/parts"), "part")
              .select("part", "block", (F.col("part_start") + F.col("before")).alias("start")))
    placed = blocks.join(starts, ["part", "block"]).select(
        "start", "width", "doc_ids", "lengths", "packed")
    return map_rows(placed, documents, "doc_id long, start long, ids binary")


def documents_in_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write a folder's documents as token ids and report on what the files hold."""
    path = scratch_dir(spark, "token-ids")
    write_ids(spark.read.parquet(f"{folder}/documents.parquet"),
              os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), path)
    return read_ids(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
