"""Token sequences of equal length in Arrow files, encoded from whole documents.

A file is an Arrow IPC file. Its record batches hold ``ids`` (a fixed-size list of token ids),
``mask`` (a fixed-size list of booleans, false on padding) and ``documents`` (the documents that
end in the sequence, each with the position after its last token). A reader can map a file into
memory and take any sequence without copying or decoding.
"""

from __future__ import annotations

import functools
import io
import itertools
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsift.llm.storage import read_files, stage, table, write_files
from barsift.llm.words import mix, value_hashes
from barsift.session import scratch_path

MAGIC = "ARROW1"
#: A place where a long text can be cut: visible text ends there and white space follows.
SAFE_CUT = re.compile(r"(?<=[!-~])(?=[ \n])")
#: Splitting as byte-level tokenizers do it, with nothing else that changes text or ids.
SPLITTING = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
LETTER, DIGIT, MARK, SPACE = 1, 2, 3, 4
#: Endings that such a tokenizer keeps with the apostrophe before them.
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")
#: Byte-level vocabularies write a printable byte as itself, and the others as the letters from U+0100 on.
HIDDEN = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
BYTE_LETTERS = np.arange(256, dtype="<u4")
BYTE_LETTERS[HIDDEN] = 256 + np.arange(len(HIDDEN))
#: A byte that UTF-8 never uses, and the letter that stands for it between pieces.
BETWEEN = 0xFF
BYTE_LETTERS[BETWEEN] = ord("\n")


class Encoder:
    """Encodes texts with a byte-level tokenizer, keeping the ids of pieces seen before.

    Such a tokenizer cuts a text into pieces by simple rules (a run of letters, digits or marks with the blank
    before it, or white space) and encodes each by itself. Here the pieces of many texts are found and hashed at once
    on arrays, and their ids taken from a table that has one place per hash. Only pieces that aren't in the
    table go through the tokenizer, once per batch. Texts that contain an added token, such as an end mark, go
    through it whole, and so do all texts if the tokenizer cuts them differently.
    """

    def __init__(self, definition: str, places: int = 1 << 20, width: int = 10, longest: int = 60, at_once: int = 1 << 17):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        given = json.loads(definition)
        cut, model = given.get("pre_tokenizer") or {}, given["model"]
        self.by_piece = (
            {k: cut.get(k) for k in SPLITTING} == SPLITTING and given.get("normalizer") is None and model["type"] == "BPE"
            and not model.get("dropout") and (given.get("post_processor") or SPLITTING)["type"] == "ByteLevel"
        )
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.kinds = np.zeros(0x110000, np.uint8)
        self.longest, self.at_once = longest, at_once
        self.keys = np.zeros(places, np.uint64)
        self.counts = np.zeros(places, np.uint8)
        self.table = np.zeros((places, width), self.dtype)

    def whole(self, text: str) -> np.ndarray:
        """The ids of one text, straight from the tokenizer."""
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def kind_of(self, points: np.ndarray) -> np.ndarray:
        """Whether each character is a letter, digit, mark or white space to the tokenizer, which is asked once for each."""
        kinds = self.kinds[points]
        if not kinds.all():
            split = self.tokenizer.pre_tokenizer.pre_tokenize_str
            for point in np.unique(points[kinds == 0]).tolist():
                joins = [len(split(like + chr(point))) == 1 for like in "a1!"]
                self.kinds[point] = joins.index(True) + 1 if any(joins) else SPACE
            kinds = self.kinds[points]
        return kinds

    def piece_starts(self, text: str, points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """First characters of all pieces of texts that are joined to ``text`` and begin at ``firsts``."""
        kinds, blank = self.kind_of(points), points == 32
        space = kinds == SPACE
        first, last = np.zeros(len(points), bool), np.zeros(len(points), bool)
        first[firsts], last[firsts - 1] = True, True
        start = first.copy()
        start[1:] |= (kinds[1:] != kinds[:-1]) & ~(blank[:-1] & ~space[1:])  # a blank goes with what follows
        start[1:-1] |= space[1:-1] & ~last[1:-1] & ~space[2:]  # and so the last of several is cut off
        for at in np.flatnonzero((points == 39) & start).tolist():
            for ending in ENDINGS:
                end = at + 1 + len(ending)
                if text.startswith(ending, at + 1) and not first[at + 1 : end].any():
                    start[at + 1 : end] = False
                    start[end : end + 1] = True
        return np.flatnonzero(start)

    def pieces(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece, which the tokenizer never splits before merging."""
        data = bytes([BETWEEN]).join([piece.encode() for piece in pieces])
        letters = BYTE_LETTERS[np.frombuffer(data, np.uint8)].tobytes().decode("utf-32-le")
        tokenize = self.model.tokenize
        return [[token.id for token in tokenize(piece)] for piece in letters.split("\n")]

    def encode_joined(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of texts that aren't empty, all at once."""
        text = "".join(texts)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        firsts = np.cumsum([0, *map(len, texts[:-1])])
        starts = self.piece_starts(text, points, firsts)
        ends = np.append(starts[1:], len(points))
        hashes = value_hashes(mix(points.astype(np.uint64) + np.uint64(1 << 40)), starts, ends)
        at = (hashes & np.uint64(len(self.keys) - 1)).astype(np.int64)
        missing = np.flatnonzero(self.keys[at] != hashes)
        counts, ids = self.counts[at], self.table[at]
        long: dict[int, list[int]] = {}
        if len(missing):
            _, one, same = np.unique(hashes[missing], return_index=True, return_inverse=True)
            one = missing[one]
            found = self.pieces([text[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())])
            sizes = np.array(list(map(len, found)))
            short = (sizes <= ids.shape[1]) & (ends[one] - starts[one] <= self.longest)
            rows = np.zeros((len(found), ids.shape[1]), ids.dtype)
            used = np.arange(ids.shape[1]) < np.where(short, sizes, 0)[:, None]
            rows[used] = list(itertools.chain.from_iterable(itertools.compress(found, short)))
            counts[missing], ids[missing] = np.where(short, sizes, 0)[same], rows[same]
            long = {int(k): found[s] for k, s in zip(missing, same) if not short[s]} if not short.all() else {}
            kept = one[short]
            self.keys[at[kept]], self.counts[at[kept]], self.table[at[kept]] = hashes[kept], sizes[short], rows[short]
        flat = ids[np.arange(ids.shape[1]) < counts[:, None]]
        places = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        if long:
            more = np.array(list(map(len, long.values())))
            flat = np.insert(flat, np.repeat(places[list(long)], more), list(itertools.chain.from_iterable(long.values())))
            added = np.zeros(len(places), np.int64)
            added[np.array(list(long)) + 1] = more
            places += np.cumsum(added)
        return np.split(flat, places[np.searchsorted(starts, firsts[1:])])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        out: list[list[np.ndarray]] = [[] for _ in texts]
        parts: list[tuple[int, str]] = []
        for k, text in enumerate(texts):
            if not self.by_piece or any(map(text.__contains__, self.added)):
                out[k].append(self.whole(text))
                continue
            begin = 0
            while len(text) - begin > self.at_once and (cut := SAFE_CUT.search(text, begin + self.at_once)):
                parts.append((k, text[begin : cut.start()]))
                begin = cut.start()
            if begin < len(text):
                parts.append((k, text[begin:]))
        first = size = 0
        for last, (_, part) in enumerate(parts, 1):
            size += len(part)
            if size >= self.at_once or last == len(parts):
                for (k, _), ids in zip(parts[first:last], self.encode_joined([p for _, p in parts[first:last]])):
                    out[k].append(ids)
                first, size = last, 0
        return [ids[0] if len(ids) == 1 else np.concatenate(ids or [np.zeros(0, self.dtype)]) for ids in out]


@functools.lru_cache(1)
def encoder(definition: str) -> Encoder:
    """The worker's encoder, kept between tasks with the pieces it knows."""
    return Encoder(definition)


def pack(documents: list[tuple[int | None, np.ndarray]], length: int, order: tuple[int, int],
         batch: int = 1024) -> bytes:
    """One Arrow file, without its closing magic, of the documents' ids end to end, cut into sequences of
    ``length``."""
    sizes = np.array([len(ids) for _, ids in documents])
    flat = np.concatenate([ids for _, ids in documents])
    rows = -(-len(flat) // length)
    ids = np.zeros(rows * length, flat.dtype)
    ids[: len(flat)] = flat
    ends = np.cumsum(sizes)
    lists = np.searchsorted((ends - 1) // length, np.arange(rows + 1)).astype("int32")
    entries = pa.StructArray.from_arrays(
        [pa.array([d for d, _ in documents], pa.int64()), pa.array(ends, pa.int64())], ["doc_id", "end"]
    )
    whole = pa.record_batch({
        "ids": pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
        "mask": pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(ids)) < len(flat)), length),
        "documents": pa.ListArray.from_arrays(pa.array(lists), entries),
    })
    whole = whole.replace_schema_metadata({"part": str(order[0]), "file": str(order[1])})
    sink = io.BytesIO()
    with pa.ipc.new_file(sink, whole.schema) as writer:
        for start in range(0, rows, batch):
            writer.write_batch(whole.slice(start, batch))
    sink.truncate(sink.tell() - len(MAGIC))
    return sink.getvalue()


def unpack(content: bytes) -> tuple[tuple[int, int], np.ndarray, list[int | None], np.ndarray]:
    """A file's order, its ids end to end, and its documents with the position after each."""
    reader = pa.ipc.open_file(pa.py_buffer(content))
    whole = reader.read_all()
    ids = np.concatenate([c.flatten().to_numpy() for c in whole["ids"].chunks])
    entries = [c.flatten() for c in whole["documents"].chunks]
    meta = whole.schema.metadata
    return (
        (int(meta[b"part"]), int(meta[b"file"])),
        ids,
        [d for e in entries for d in e.field("doc_id").to_pylist()],
        np.concatenate([e.field("end").to_numpy() for e in entries]),
    )


class Sequences:
    """The sequences of one token file on a local disk, mapped into memory and read without copying."""

    def __init__(self, path: str):
        self.reader = pa.ipc.open_file(pa.memory_map(path))
        self.batches = [self.reader.get_batch(k) for k in range(self.reader.num_record_batches)]
        self.firsts = np.cumsum([0, *(b.num_rows for b in self.batches)])

    def __len__(self) -> int:
        return int(self.firsts[-1])

    def __getitem__(self, k: int) -> np.ndarray:
        """The ids of sequence ``k``, a view of the file; padding at the end of the last one is left out."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        batch = int(np.searchsorted(self.firsts, k, "right")) - 1
        row = k - int(self.firsts[batch])
        ids, mask = (self.batches[batch].column(c) for c in ("ids", "mask"))
        values = ids.values.to_numpy(zero_copy_only=True)[(ids.offset + row) * ids.type.list_size :][: ids.type.list_size]
        return values if k < len(self) - 1 else values[: mask[row].values.true_count]


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = 2, length: int = 2048,
                      file_tokens: int = 1 << 22) -> None:
    """Encode every document's text and write Arrow files under ``path`` in ascending doc_id order.

    ``definition`` is the tokenizer's JSON text. ``end_id`` follows each document. A null or empty
    text is the end id alone; rows without doc_id come first; equal doc_ids keep all their rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(shared.value)
        end = np.array([end_id], codec.dtype)
        part, file, held, tokens = TaskContext.get().partitionId(), 0, [], 0

        def closed() -> pa.RecordBatch:
            content = pack(held, length, (part, file))
            return pa.record_batch({"content": pa.array([content], pa.binary())})

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                texts = [t or "" for t in some.column("text").to_pylist()]
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), codec.encode(texts)):
                    ids = np.append(ids, end)
                    held.append((doc_id, ids))
                    tokens += len(ids)
                    if tokens >= file_tokens:
                        yield closed()
                        file, held, tokens = file + 1, [], 0
        if held:
            yield closed()

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    write_files(ordered.mapInArrow(encode, "content binary"), path, MAGIC)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: per document doc_id, start (ids of all documents before it), n_tokens
    and ids_crc32 (of its ids as little-endian unsigned 32-bit integers)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                (part, file), ids, doc_ids, ends = unpack(content.as_buffer())
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts.tolist(), ends.tolist())]
                n = len(doc_ids)
                yield pa.record_batch({
                    "part": pa.array(np.full(n, part), pa.int64()), "file": pa.array(np.full(n, file), pa.int64()),
                    "doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(starts, pa.int64()),
                    "n_tokens": pa.array(ends - starts, pa.int64()), "ids_crc32": pa.array(sums, pa.int64()),
                })

    schema = "part long, file long, doc_id long, start long, n_tokens long, ids_crc32 long"
    found = stage(read_files(spark, path).select("content").mapInArrow(scan, schema), "token-index")
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = found.groupBy("part", "file").agg(F.sum("n_tokens").alias("n"))
    files = files.select("part", "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return found.join(files, ["part", "file"]).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer; by default the byte-level one of the TOKENIZER_DIR folder."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files in the shared scratch folder and return the index read from them."""
    path = scratch_path(spark, "tokens")
    write_token_files(docs, path, tokenizer_definition())
    return token_index(spark, path)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents of a data folder into token files and list what the files hold."""
    return encode_documents(spark, table(spark, folder, "documents"))
