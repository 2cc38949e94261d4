"""Byte-pair encoding and decoding of whole texts.

A pair of bytes that occurs inside no token of the vocabulary can never be
merged across, so a text may be cut between them.  The encoder cuts at such
pairs, encodes every distinct fragment once and joins the ids; the ids equal
those of the whole text.  Fragments are short and repeat often, so most of a
corpus is served from the fragments that a worker has already encoded.
"""

from __future__ import annotations

import hashlib
import json
import os
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from newsmill.llm.packed import BLANKS, Block, Places, annotate, distinct, gather, hasher
from newsmill.sources.tables import read_table

#: Fragments a worker remembers before it starts anew.
REMEMBERED = 2_000_000


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file as text; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the others follow from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(vocabulary: str) -> list[bytes]:
    """The bytes of each token id; an added token stands for its own text."""
    spec, letters = json.loads(vocabulary), byte_letters()
    added = {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
    known = {i: bytes(letters[c] for c in word) for word, i in spec["model"]["vocab"].items() if i not in added} | added
    return [known.get(i, b"") for i in range(max(known) + 1)]


def forced_cuts(tokens: list[bytes]) -> np.ndarray:
    """Truth table [previous byte, next byte]: pairs at which a text may be cut.

    Beside the pairs that no token holds, the split into words must stay the
    same on both sides: no cut follows white space (its last character goes
    with the next word) or precedes an apostrophe (which may start a
    contraction), and none falls inside a character.
    """
    cut = np.ones((256, 256), bool)
    joined = np.frombuffer(b"".join(tokens), np.uint8)
    inside = np.ones(len(joined), bool)
    inside[np.cumsum([len(t) for t in tokens]) - 1] = False
    at = np.flatnonzero(inside[:-1])
    cut[joined[at], joined[at + 1]] = False
    cut[list(BLANKS), :] = False
    cut[:, ord("'")] = False
    cut[:, 0x80:0xC0] = False
    return cut


def _wide_blanks() -> np.ndarray:
    """Truth table over the last two bytes of the white space outside ASCII."""
    table = np.zeros(65536, bool)
    for code in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000):
        a, b = chr(code).encode()[-2:]
        table[a << 8 | b] = True
    return table


class Encoder:
    """Encodes blocks of texts; ids equal the tokenizers library's on whole texts."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokens = token_bytes(vocabulary)
        self.cut = forced_cuts(self.tokens).ravel()
        self.blank = _wide_blanks()
        self.letters = {b: c for c, b in byte_letters().items()}
        self.special = [t["content"].encode() for t in json.loads(vocabulary).get("added_tokens", [])]
        self._forget()

    def _forget(self):
        self.known = Places(22)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.start = np.zeros(1 << 16, np.int32)
        self.length = np.zeros(1 << 16, np.int32)
        self.used = 0

    def _fragments(self, block: Block) -> np.ndarray:
        """Starts of the fragments, in order."""
        data = block.data
        pair = data[:-1].astype(np.uint16) << 8 | data[1:]
        mark = np.zeros(len(data) + 1, bool)
        mark[1:-1] = self.cut[pair]
        mark[2:-1] &= ~self.blank[pair[:-1]]
        mark[block.bounds] = True
        raw = data.tobytes()
        for word in self.special:  # added tokens are taken out of a text before anything else
            at = raw.find(word)
            while at >= 0:
                end = at + len(word)
                if not np.any((block.bounds > at) & (block.bounds < end)):
                    mark[at + 1:end] = False
                    mark[[at, end]] = True
                    at = raw.find(word, end)
                else:
                    at = raw.find(word, at + 1)
        return np.flatnonzero(mark[:-1])

    def _ids(self, fragments: list[str]) -> list[list[int]]:
        """Ids of each fragment; a single word needs no further split."""
        word = self.tokenizer.model.tokenize
        found = [[t.id for t in word(f.encode().decode("latin-1").translate(self.letters))]
                 if f[f[0] == " ":].isalpha() else None for f in fragments]
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([fragments[i] for i in rest], add_special_tokens=False)):
            found[i] = e.ids
        return found

    def _learn(self, keys: np.ndarray, fragments: list[str]) -> None:
        found = self._ids(fragments)
        lengths = np.fromiter(map(len, found), np.int32, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
        n, end = self.known.used, self.used + len(flat)
        self.start = room(self.start, n + len(keys))
        self.length = room(self.length, n + len(keys))
        self.ids = room(self.ids, end)
        self.ids[self.used:end] = flat
        self.start[n:n + len(keys)] = self.used + np.cumsum(lengths) - lengths
        self.length[n:n + len(keys)] = lengths
        self.known.add(keys)
        self.used = end

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts end to end, bounds of each text's ids)."""
        if not len(block.data):
            return np.zeros(0, np.uint32), np.zeros(len(block) + 1, np.int64)
        starts = self._fragments(block)
        ends = np.append(starts[1:], len(block.data))
        keys = hasher(block.data, fold=False)(starts, ends)
        if self.known.used > REMEMBERED:
            self._forget()
        places = self.known.find(keys)
        new = np.flatnonzero(places < 0)
        if len(new):
            _, unique, first = distinct(keys[new])
            raw = block.data.tobytes()
            at, to = starts[new[first]].tolist(), ends[new[first]].tolist()
            self._learn(unique, [raw[a:b].decode() for a, b in zip(at, to)])
            places[new] = self.known.find(keys[new])
        lengths = self.length[places]
        ids = self.ids[gather(self.start[places], lengths)]
        of_text = np.searchsorted(starts, block.bounds)
        return ids, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])[of_text]


def room(array: np.ndarray, size: int) -> np.ndarray:
    """The array, grown to at least ``size``."""
    return array if size <= len(array) else np.concatenate([array, np.zeros(size, array.dtype)])


class Decoder:
    """Turns ids back into bytes."""

    def __init__(self, vocabulary: str):
        tokens = token_bytes(vocabulary)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.length = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.start = np.cumsum(self.length) - self.length

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bytes of all texts end to end, bounds of each text)."""
        lengths = self.length[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.bytes[gather(self.start[ids], lengths)], ends[bounds]


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``ids``, the token ids of each whole text (a null text has none)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def measure():
        import pyarrow as pa

        encoder = _encoder(shared)

        def of(block):
            ids, bounds = encoder.encode(block)
            return [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))]

        return of

    return annotate(docs, text, T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType()))]), measure, keep)


def decode_ids(docs: DataFrame, vocabulary: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replace ``text`` by what the ids say; bytes that are no UTF-8 become U+FFFD, null ids a null text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    others = [c for c in docs.columns if c.lower() != text.lower()]
    schema = T.StructType([docs.schema[c] for c in others] + [T.StructField(text, T.StringType())])

    def run(batches):
        import pyarrow as pa

        decoder = Decoder(shared.value)
        for batch in batches:
            column = batch.column(ids)
            for first in range(0, len(column), 256):
                part = column.slice(first, 256)
                lengths = np.nan_to_num(part.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
                data, at = decoder.decode(part.flatten().to_numpy(zero_copy_only=False).astype(np.int64),
                                          np.concatenate([[0], np.cumsum(lengths)]))
                raw, at = data.tobytes(), at.tolist()
                texts = [None if null else raw[a:b].decode("utf-8", "replace")
                         for a, b, null in zip(at, at[1:], part.is_null().to_pylist())]
                rows = batch.slice(first, 256)
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), pa.array(texts, pa.string())],
                                                 names=[*others, text])

    return docs.mapInArrow(run, schema)


_ENCODERS: dict[int, Encoder] = {}


def _encoder(shared) -> Encoder:
    """The worker's encoder for a broadcast vocabulary; it keeps its fragments between tasks."""
    key = hash(shared.value)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(shared.value)
    return _ENCODERS[key]


DIGESTS = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
                        T.StructField("decoded_sha256", T.StringType())])


def round_trip_digests(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode and decode each text and add the token count and the SHA-256 of
    the ids (little-endian, 32 bits each) and of the decoded text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def measure():
        encoder, decoder = _encoder(shared), Decoder(shared.value)

        def of(block):
            ids, bounds = encoder.encode(block)
            data, ends = decoder.decode(ids, bounds)
            raw, back = memoryview(ids.astype("<u4").tobytes()), memoryview(data.tobytes())
            at, to = (bounds * 4).tolist(), ends.tolist()
            sha = hashlib.sha256
            return [np.diff(bounds), [sha(raw[a:b]).hexdigest() for a, b in zip(at, at[1:])],
                    [sha(str(back[a:b], "utf-8", "replace").encode()).hexdigest() for a, b in zip(to, to[1:])]]

        return of

    return annotate(docs, text, DIGESTS, measure, keep)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return round_trip_digests(read_table(spark, folder, "documents"), read_vocabulary(), keep=["doc_id"])
