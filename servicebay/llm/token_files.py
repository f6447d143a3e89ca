"""Token ids in binary files that give single documents without reading the rest.

A file holds one zstandard frame per document, each independent and with its
own checksum, then one frame with the document ids, then a seek table: a
skippable frame in the public seekable layout (compressed and plain size of
every frame, number of frames, magic number).  A reader fetches the seek
table, then only the frames it wants; any zstandard tool can unpack the whole.

Texts are encoded piecewise.  The tokenizer never joins characters across a
space or line break, so each distinct piece is encoded once per worker and
looked up afterwards.
"""

from __future__ import annotations

import functools
import json
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicebay.llm.storage import file_system, load_tokenizer, new_folder, small_batches, tokenizer_json

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
MANIFEST_SCHEMA = "part int, path string, n_docs long, n_tokens long"


class PieceEncoder(dict):
    """Encodes texts to little-endian ids; maps pieces it has met to their ids.

    A plain word, with or without a full stop or comma, goes to the merges
    directly as lower-case letters; the tokenizer's normalising and splitting
    would leave such letters as they are.  Any other piece takes its full path.
    """

    REMEMBERED, SHORT, LONG = 600_000, 6, 40
    WORD = re.compile("([a-zß-öø-ÿ]+)([.,]?)")

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = load_tokenizer(tokenizer)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.words = None
        spec = json.loads(tokenizer)
        kinds = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if kinds == ["NFC", "Replace", "Lowercase"] and [p["type"] for p in splits] == ["Split", "ByteLevel"]:
            from tokenizers.pre_tokenizers import ByteLevel

            self.words = self.tokenizer.model.tokenize
            # The merges know letters beyond ASCII by the stand-ins of their bytes.
            stand_in = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
            self.letters = {c: stand_in(chr(c))[0][0] for c in range(ord("ß"), 256)}

    def __missing__(self, piece: str) -> bytes:
        word = self.WORD.fullmatch(piece.lower()) if self.words else None
        if word is None:
            ids = array(self.code, self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        elif word[2]:
            ids = self[word[1]] + self[word[2]]
        elif word[1] != piece:
            ids = self[word[1]]
        else:
            letters = piece if piece.isascii() else piece.translate(self.letters)
            ids = array(self.code, [t.id for t in self.words(letters)]).tobytes()
        if len(piece) <= self.LONG:
            if len(self) >= self.REMEMBERED:  # frequent words are short
                kept = {p: i for p, i in self.items() if len(p) <= self.SHORT}
                self.clear()
                self.update(kept if len(kept) < self.REMEMBERED // 2 else {})
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> PieceEncoder:
    return PieceEncoder(tokenizer)


class TokenFileWriter:
    """Writes documents to one file; ``close`` adds the ids and the seek table."""

    def __init__(self, stream, dtype: np.dtype):
        self.stream, self.dtype = stream, np.dtype(dtype)
        self.compressor = zstandard.ZstdCompressor(level=1, write_checksum=True, write_content_size=True)
        self.sizes, self.ids, self.n_tokens = [], [], 0

    def _frame(self, data: bytes) -> None:
        frame = self.compressor.compress(data)
        self.stream.write(frame)
        self.sizes += (len(frame), len(data))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._frame(ids)
        self.ids.append(doc_id)
        self.n_tokens += len(ids) // self.dtype.itemsize

    def close(self) -> None:
        known = np.array([i is not None for i in self.ids], "u1")
        numbers = np.array([i or 0 for i in self.ids], "<i8")
        self._frame(struct.pack("<BI", self.dtype.itemsize, len(self.ids)) + numbers.tobytes() + known.tobytes())
        table = np.array(self.sizes, "<u4").tobytes()
        footer = struct.pack("<IBI", len(self.sizes) // 2, 0, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)


class TokenFileReader:
    """Random access to the documents of one file (anything with seek and read)."""

    def __init__(self, stream):
        self.stream = stream
        end = stream.seek(0, 2)
        stream.seek(end - 9)
        frames, _, magic = struct.unpack("<IBI", stream.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("not a token file: no seek table at its end")
        stream.seek(end - 9 - 8 * frames)
        self.sizes = np.frombuffer(stream.read(8 * frames), "<u4").reshape(-1, 2).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes[:, 0])])
        self.decompressor = zstandard.ZstdDecompressor()
        index = self._frame(frames - 1)
        width, n = struct.unpack_from("<BI", index)
        self.dtype = np.dtype(f"<u{width}")
        numbers, known = np.frombuffer(index, "<i8", n, 5), np.frombuffer(index, "u1", n, 5 + 8 * n)
        self.doc_ids = [int(i) if k else None for i, k in zip(numbers, known, strict=True)]

    def _frame(self, i: int) -> bytes:
        self.stream.seek(int(self.starts[i]))
        return self.decompressor.decompress(self.stream.read(int(self.sizes[i, 0])))

    def __len__(self) -> int:
        return len(self.doc_ids)

    def tokens(self, i: int) -> np.ndarray:
        """Token ids of the i-th document; a damaged frame raises an error."""
        return np.frombuffer(self._frame(i), self.dtype)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files of ascending doc_id; return their manifest.

    Null text counts as empty: such a document holds only ``end_id``.  Rows
    without an id come first; repeated ids stay, ordered by text.  A retried
    task writes a file of its own name and only the committed one is listed.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # as large as the vocabulary

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        fs, inner = file_system(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.tokens.zst"
        writer = None
        for batch in batches:
            if writer is None:
                fs.create_dir(inner, recursive=True)
                writer = TokenFileWriter(fs.open_output_stream(f"{inner}/{name}", compression=None), encoder.dtype)
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                writer.add(None if pd.isna(doc_id) else int(doc_id), encoder.encode(text) + end)
        if writer is not None:
            writer.close()
            writer.stream.close()
            yield pd.DataFrame({"part": [part], "path": [f"{folder}/{name}"],
                                "n_docs": [len(writer.ids)], "n_tokens": [writer.n_tokens]})

    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest"))
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum covers
    the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                fs, inner = file_system(path)
                with fs.open_input_file(inner) as stream:
                    file = TokenFileReader(stream)
                    counts = file.sizes[:-1, 1] // file.dtype.itemsize
                    yield pd.DataFrame({
                        "doc_id": pd.array(file.doc_ids, "Int64"),
                        "start": start + np.cumsum(counts) - counts, "n_tokens": counts,
                        "ids_crc32": [zlib.crc32(file.tokens(i).astype("<u4").tobytes())
                                      for i in range(len(file))]})

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    placed = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(parts, "part").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Write all documents as token files and describe each from what the files hold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet") if docs is None else docs
    manifest = write_token_files(docs, new_folder(spark, "token-files"),
                                 tokenizer_json("word_bpe_49k.json"), end_id=2)
    return read_token_files(manifest)
