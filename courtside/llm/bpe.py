"""Byte-level BPE over a corpus: every distinct word is encoded once.

Documents are split into pre-tokens and numbered by position in bundles. Only
a bundle's distinct words are shuffled by word, where each is encoded once for
the whole corpus; the ids go back to the bundles and are put together by
position. Decoding looks ids up in the table of token bytes.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from courtside.llm import buffers

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
BUNDLE_BYTES = 8 << 20
RUN = 1 << 18
"""Words or ids that are put together at a time; it bounds what a task holds besides its input and output."""

# The pattern's letters, numbers and white space below U+0100; the standard library reads such texts faster.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
_NARROW = re.compile(f" ?[{_L}]+|'(?:[stmd]|re|ve|ll)| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
_WIDE = regex.compile(PATTERN)


def pre_tokens(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _WIDE.findall(text)
    return _NARROW.findall(text)


def read_ranks(folder: str | None = None, name: str = VOCABULARY) -> dict[bytes, int]:
    """Token bytes and their ranks; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers below 2**31, compressed one byte plane after the other."""
    return pa.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * count, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, count).T).view("<i4").reshape(-1)


def _gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``flat[start : start + size]`` one after the other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)]


def _runs(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and end row of runs of rows with about RUN items together; a larger row is a run of its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    row = 0
    while row < len(ends):
        before = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, before + RUN, side="right")))
        yield row, end
        row = end


_BUNDLE = "bundle long, docs array<long>, sizes array<int>, places binary, count int, words binary, bytes int, lengths binary"
_WORDS = "part int, bundle long, count int, words binary, bytes int, lengths binary"


def _packed_words(words: list[bytes]) -> list:
    joined = b"".join(words)
    return [len(words), pa.compress(joined, "zstd", asbytes=True), len(joined), _pack(np.fromiter(map(len, words), np.int64, len(words)))]


def _unpacked_words(count: int, words: bytes, size: int, lengths: bytes) -> list[bytes]:
    joined = pa.decompress(words, size, "zstd", asbytes=True)
    ends = np.cumsum(_unpack(lengths, count)).tolist()
    return [joined[a:b] for a, b in zip([0, *ends], ends)]


def _record(rows: list[list], schema: str, kinds: list[pa.DataType]) -> pa.RecordBatch:
    names = [c.split()[0] for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for row, end, _, _ in buffers.pieces(batch.column(1), BUNDLE_BYTES):
            known: dict[str, int] = {}
            sizes, places = [], []
            for text in batch.column(1).slice(row, end - row).to_pylist():
                words = pre_tokens(text or "")
                sizes.append(len(words))
                places.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int32, len(words)))
            rest = _packed_words([w.encode("utf-8", "replace") for w in known])
            yield _record([[number, batch.column(0).slice(row, end - row).to_pylist(), sizes, _pack(np.concatenate(places)), *rest]], _BUNDLE,
                          [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.int32(), pa.binary(), pa.int32(), pa.binary()])
            number += 1


def _parts(words: list[bytes], parts: int) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % parts


def _deal(parts: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = _unpacked_words(row["count"], row["words"], row["bytes"], row["lengths"])
                part = _parts(words, parts)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1)).tolist()
                rows = [[p, row["bundle"], *_packed_words([words[i] for i in order[cuts[p] : cuts[p + 1]].tolist()])]
                        for p in range(parts) if cuts[p] < cuts[p + 1]]
                if rows:
                    yield _record(rows, _WORDS, [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.binary()])
    return deal


def _encode(shared):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        known: dict[bytes, bytes] = {}
        for batch in batches:
            for row in batch.to_pylist():
                codes = []
                for word in _unpacked_words(row["count"], row["words"], row["bytes"], row["lengths"]):
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = array("i", encoder.encode_ordinary(word.decode())).tobytes()
                    codes.append(ids)
                sizes = np.fromiter(map(len, codes), np.int32, len(codes)) // 4
                flat = np.frombuffer(b"".join(codes), np.int32)
                yield _record([[row["bundle"], row["part"], len(codes), _pack(sizes), len(flat), _pack(flat)]], _CODES,
                              [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.binary()])
    return encode


_CODES = "bundle long, part int, count int, sizes binary, total int, ids binary"


def _assemble(parts: int):
    def assemble(bundle: pa.Table, codes: pa.Table) -> pa.Table:
        out = []
        for row in bundle.to_pylist():
            part = _parts(_unpacked_words(row["count"], row["words"], row["bytes"], row["lengths"]), parts)
            sizes, starts, flat, at = np.zeros(row["count"], np.int64), np.zeros(row["count"], np.int64), [np.zeros(0, np.int32)], 0
            for code in codes.to_pylist():
                mine = np.flatnonzero(part == code["part"])
                sizes[mine] = n = _unpack(code["sizes"], code["count"])
                starts[mine] = at + np.cumsum(n) - n
                flat.append(_unpack(code["ids"], code["total"]))
                at += code["total"]
            docs = np.asarray(row["sizes"], np.int64)
            places = _unpack(row["places"], int(docs.sum()))
            ends = np.r_[0, np.cumsum(sizes[places])]
            flat, ids = np.concatenate(flat), np.empty(ends[-1], np.int32)
            for a in range(0, len(places), RUN):
                words = places[a : a + RUN]
                ids[ends[a] : ends[a + len(words)]] = _gather(flat, starts[words], sizes[words])
            ends = ends[np.r_[0, np.cumsum(docs)]]
            out.append(pa.table({"id": pa.array(row["docs"], pa.int64()),
                                 "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))}))
        return pa.concat_tables(out)
    return assemble


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: dict[bytes, int] | None = None) -> DataFrame:
    """(id, ids) of every document: its token ids, without special tokens.

    Null and empty texts have no ids. Every row is answered, so repeated and
    null ids come back as often as they came.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(ranks or read_ranks())
    bundles = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(_bundles, _BUNDLE).repartition("bundle"))
    codes = bundles.mapInArrow(_deal(parts), _WORDS).groupBy("part").applyInArrow(_encode(shared), _CODES)
    return (
        bundles.groupBy("bundle").cogroup(codes.groupBy("bundle"))
        .applyInArrow(_assemble(parts), "id long, ids array<int>").withColumnRenamed("id", id_col))


def decode_ids(tokens: DataFrame, ids_col: str = "ids", out_col: str = "decoded", ranks: dict[bytes, int] | None = None) -> DataFrame:
    """The table with the bytes that each row's ids stand for in ``out_col``; null ids give no bytes."""
    table = sorted((ranks or read_ranks()).items(), key=lambda x: x[1])
    if [rank for _, rank in table] != list(range(len(table))):
        raise ValueError("ranks must run from 0 without gaps")
    shared = tokens.sparkSession.sparkContext.broadcast([token for token, _ in table])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = np.frombuffer(b"".join(shared.value), np.uint8)
        sizes = np.fromiter(map(len, shared.value), np.int64, len(shared.value))
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            column = batch.schema.get_field_index(ids_col)
            counts = np.asarray(pc.fill_null(pc.list_value_length(batch.column(column)), 0))
            for row, end in _runs(counts):
                part = batch.slice(row, end - row)
                texts = []
                for ids in part.column(column):
                    ids = np.asarray(ids.values) if ids.is_valid else np.zeros(0, np.int32)
                    texts.append(b"".join(_gather(flat, starts[i], sizes[i]).tobytes() for i in (ids[a : a + RUN] for a in range(0, len(ids), RUN))))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, out_col])

    kept = tokens.drop(out_col)
    return kept.mapInArrow(decode, StructType([*kept.schema.fields, StructField(out_col, BinaryType())]))

