"""Token-id files in patched frame-of-reference blocks.

A file holds the ids of a run of documents in order.  Every block of 256 ids
stores its smallest id, the differences to it packed at a width that fits most
of them, and the high bits of the few that need more as exceptions.  The index
says where each block's words and exceptions begin, so any document's ids can
be read without decoding what stands before them.
"""

from __future__ import annotations

import io
import uuid
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsmill.llm.bpe import _encoder, read_vocabulary
from newsmill.llm.packed import blocks
from newsmill.session import fresh_dir
from newsmill.sources import files
from newsmill.sources.tables import read_table

BLOCK = 256
LANES = BLOCK // 64
#: Blocks packed at a time, few enough to stay in a core's cache.
STRIP = 256
#: Share of a block's differences that its width must hold.
FITTING = 0.96
#: Ids in a file, unless one document has more.
FILE_IDS = 4 << 20


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack rows of 256 values of ``width`` bits: each lane of 64 values fills ``width`` words."""
    packed = np.empty((len(values), width * LANES), np.uint64)
    for first in range(0, len(values), STRIP):
        lanes = values[first:first + STRIP].astype(np.uint64).reshape(-1, 64, LANES).transpose(1, 0, 2).copy()
        words = np.zeros((width, *lanes.shape[1:]), np.uint64)
        for i in range(64):
            word, shift = divmod(i * width, 64)
            words[word] |= lanes[i] << np.uint64(shift)
            if shift + width > 64:
                words[word + 1] |= lanes[i] >> np.uint64(64 - shift)
        packed[first:first + STRIP] = words.transpose(1, 0, 2).reshape(-1, width * LANES)
    return packed


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    """Undo :func:`_pack`."""
    values = np.empty((len(packed), BLOCK), np.uint32)
    for first in range(0, len(packed), STRIP):
        words = packed[first:first + STRIP].reshape(-1, width, LANES).transpose(1, 0, 2).copy()
        lanes = np.empty((64, *words.shape[1:]), np.uint64)
        for i in range(64):
            word, shift = divmod(i * width, 64)
            np.right_shift(words[word], np.uint64(shift), out=lanes[i])
            if shift + width > 64:
                lanes[i] |= words[word + 1] << np.uint64(64 - shift)
        lanes &= np.uint64((1 << width) - 1)
        values[first:first + STRIP] = lanes.astype(np.uint32).transpose(1, 0, 2).reshape(-1, BLOCK)
    return values


def encode_file(ids: np.ndarray, bounds: np.ndarray, doc_ids: np.ndarray, known: np.ndarray) -> bytes:
    """The bytes of a file; document i has ids[bounds[i]:bounds[i + 1]], and a null doc_id where not ``known``."""
    count = -(-len(ids) // BLOCK)
    table = np.zeros(count * BLOCK, np.uint32)
    table[:len(ids)] = ids
    if len(ids):
        table[len(ids):] = ids[-1]
    table = table.reshape(count, BLOCK)
    least = table.min(axis=1, initial=0) if not count else table.min(axis=1)
    table = table - least[:, None]
    fitting = np.partition(table, int(FITTING * (BLOCK - 1)), axis=1)[:, int(FITTING * (BLOCK - 1))]
    width = np.ceil(np.log2(fitting + 1.0)).astype(np.uint8)
    word_start = np.concatenate([[0], np.cumsum(width.astype(np.int64) * LANES)])
    words = np.zeros(word_start[-1], np.uint64)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        at = word_start[own][:, None] + np.arange(w * LANES)
        words[at] = _pack(table[own] & np.uint32((1 << w) - 1), w)
    high = table >> np.minimum(width, 31)[:, None].astype(np.uint32)
    high[width > 31] = 0
    block, position = np.nonzero(high)
    exceptions = np.concatenate([[0], np.cumsum(np.bincount(block, minlength=count))]).astype(np.int64)
    out = io.BytesIO()
    np.savez(out, size=np.array([len(ids)]), doc_ids=doc_ids, known=known, doc_start=bounds, least=least, width=width,
             word_start=word_start, words=words, exception_start=exceptions, position=position.astype(np.uint8),
             high=high[block, position].astype(np.min_scalar_type(int(high.max(initial=0)))))
    return out.getvalue()


class TokenFile:
    """A file's documents and, on demand, their ids."""

    def __init__(self, content: bytes):
        with np.load(io.BytesIO(content)) as parts:
            self.part = {k: parts[k] for k in parts.files}
        self.doc_ids, self.known, self.bounds = (self.part[k] for k in ("doc_ids", "known", "doc_start"))

    def ids(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """ids[start:end] of the file, decoding only the blocks that hold them."""
        end = int(self.part["size"][0]) if end is None else end
        if end <= start:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, -(-end // BLOCK)
        width, word_start = self.part["width"][first:last], self.part["word_start"][first:last]
        table = np.zeros((last - first, BLOCK), np.uint32)
        for w in np.unique(width[width > 0]).tolist():
            own = np.flatnonzero(width == w)
            at = word_start[own][:, None] + np.arange(w * LANES)
            table[own] = _unpack(self.part["words"][at], w)
        a, b = self.part["exception_start"][[first, last]]
        block = np.repeat(np.arange(last - first), np.diff(self.part["exception_start"][first:last + 1]))
        table[block, self.part["position"][a:b]] |= self.part["high"][a:b].astype(np.uint32) << width[block].astype(np.uint32)
        table += self.part["least"][first:last][:, None]
        return table.ravel()[start - first * BLOCK:end - first * BLOCK]


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text", file_ids: int = FILE_IDS) -> DataFrame:
    """Encode each whole text, append ``end_id`` and write the ids to files below ``folder`` in ascending doc_id order.

    A null text counts as empty; documents with a null id come first, repeated
    ids stand side by side.  Returns the catalogue of the files that count:
    file, n_docs, n_ids and start, the ids in all files before it.  Files of
    attempts that did not finish are not listed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def write(batches):
        import pyarrow as pa

        encoder, held, count = _encoder(shared), [], 0

        def flush():
            ids, lengths, names, known = (np.concatenate(x) for x in zip(*held))
            path = files.join(folder, f"{uuid.uuid4().hex}.ids")
            with files.open_output(path) as out:
                out.write(encode_file(ids, np.concatenate([[0], np.cumsum(lengths)]), names, known))
            first = int(names[0]) if known[0] else None
            return pa.RecordBatch.from_pydict(
                {"file": [path], "first": pa.array([first], pa.int64()), "n_docs": [len(lengths)], "n_ids": [len(ids)]})

        for block in blocks(batches, "text"):
            ids, bounds = encoder.encode(block)
            ends = bounds[1:] + np.arange(len(block))
            out = np.full(len(ids) + len(block), end_id, np.uint32)
            inner = np.ones(len(out), bool)
            inner[ends] = False
            out[inner] = ids
            names = block.rows.column("doc_id")
            held.append((out, np.diff(bounds) + 1, names.fill_null(0).to_numpy(), names.is_valid().to_numpy(zero_copy_only=False)))
            count += len(out)
            if count >= file_ids:
                yield flush()
                held, count = [], 0
        if held:
            yield flush()

    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    listed = ordered.mapInArrow(write, "file string, first long, n_docs long, n_ids long")
    catalogue = files.join(folder, "catalogue")
    listed.write.parquet(catalogue)
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return docs.sparkSession.read.parquet(catalogue).select(
        "file", "n_docs", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_token_files(catalogue: DataFrame) -> DataFrame:
    """Read the catalogue's files back: for each document its id, start (the
    ids of all documents before it), n_tokens and the CRC-32 of its ids."""

    def read(batches):
        import pyarrow as pa

        for batch in batches:
            for path, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with files.open_input(path) as source:
                    held = TokenFile(source.read())
                raw = memoryview(held.ids().astype("<u4").tobytes())
                at = (held.bounds * 4).tolist()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(held.doc_ids, pa.int64(), mask=~held.known), "start": held.bounds[:-1] + start,
                    "n_tokens": np.diff(held.bounds),
                    "ids_crc32": pa.array([zlib.crc32(raw[a:b]) for a, b in zip(at, at[1:])], pa.int64())})

    listed = catalogue.select("file", "start")
    spread = listed.repartition(max(1, listed.count()), "file")  # a given number of tasks stays as it is, however small the list
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids as token files in the shared folder and report
    each document's place, length and checksum as read back from them."""
    docs = read_table(spark, folder, "documents")
    return read_token_files(write_token_files(docs, read_vocabulary(), fresh_dir(spark, "token-files"), end_id=2))
