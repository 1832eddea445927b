"""Tokenised documents in files that give back any document without reading the rest.

A file is a row of independent zstandard frames, each with the token ids of some documents, each
document closed by an end id. After them come two frames that decompressors skip: the documents'
ids and lengths, and the seek table of the public seekable format, with every frame's sizes and
checksum. Any zstandard tool can unpack the file; a reader that wants few documents fetches the
end of the file and the frames that hold them.

Documents are written in ascending doc_id order (NULL first, rows of one doc_id by the hash of
their text). A NULL or empty text is just the end id. A repeated row is written again.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonewise.llm.files import open_file, write_new
from zonewise.llm.texts import read_table, stored
from zonewise.session import fresh_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
FRAME_TOKENS = 1 << 18
# A task holds the compressed file that it writes, and starts a new one at this size.
FILE_TOKENS = 1 << 26
MAX_CACHED_CHUNKS = 1_000_000
# Magic numbers of the zstandard format: a skippable frame, the seek table's frame and its footer.
DOCUMENTS_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80


class ChunkEncoder(dict):
    """The token ids of texts, put together from those of their parts between spaces.

    The tokenizer never joins text across a space, nor letters with a comma or full stop, and it
    ignores case. So a part has the same ids anywhere, and parts seen lately are not encoded again.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(",.")
        # Beyond the Latin letters, lower case can depend on the letters around.
        if word.isalpha() and (word.isascii() or max(word) < "\u0130") and (plain := word.lower()) != chunk:
            packed = self[plain] + (self[chunk[len(word) :]] if len(word) < len(chunk) else b"")
        else:
            ids = self.tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= 64:
            if len(self) >= MAX_CACHED_CHUNKS:
                self.clear()
            self[chunk] = packed
        return packed

    def encode(self, text: str | None) -> np.ndarray:
        chunks = (text or "").replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, chunks)), "<u4")


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> ChunkEncoder:
    """The encoder of this Python process, which its tasks share one after another."""
    return ChunkEncoder(Tokenizer.from_str(tokenizer_json))


class TokenFileWriter:
    """Collects documents and gives the file's content as a list of parts."""

    def __init__(self):
        self.parts: list[bytes] = []
        self.frames: list[tuple[int, int, int]] = []
        self.documents: list[tuple[int, int, int]] = []  # doc_id, whether it is NULL, ids
        self.held: list[np.ndarray] = []
        self.held_ids = self.n_tokens = 0
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id or 0, doc_id is None, len(ids)))
        self.held.append(ids)
        self.held_ids += len(ids)
        self.n_tokens += len(ids)
        if self.held_ids >= FRAME_TOKENS:
            self._close_frame()

    def _close_frame(self) -> None:
        raw = np.concatenate(self.held).astype("<u4").tobytes()
        self.parts.append(self.compressor.compress(raw))
        self.frames.append((len(self.parts[-1]), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.held, self.held_ids = [], 0

    def finish(self) -> list[bytes]:
        if self.held:
            self._close_frame()
        index = self.compressor.compress(np.array(self.documents, "<i8").reshape(-1, 3).tobytes())
        table = b"".join(struct.pack("<III", *frame) for frame in self.frames)
        # Where the index starts, seen from the end, closes it, so a reader finds it from there.
        index += struct.pack("<I", len(index))
        footer = struct.pack("<IBI", len(self.frames), HAS_CHECKSUMS, FOOTER_MAGIC)
        return [
            *self.parts,
            struct.pack("<II", DOCUMENTS_MAGIC, len(index)) + index,
            struct.pack("<II", TABLE_MAGIC, len(table) + len(footer)) + table + footer,
        ]


class TokenFileReader:
    """Reads documents by their position in the file, frame by frame."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        n_frames, _, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != FOOTER_MAGIC:
            raise ValueError("the file does not end in a seek table")
        table_at = size - 9 - 12 * n_frames
        self.frames = np.frombuffer(self._at(table_at, 12 * n_frames), "<u4").reshape(-1, 3).astype(np.int64)
        (index_size,) = struct.unpack("<I", self._at(table_at - 12, 4))
        index = zstandard.decompress(self._at(table_at - 12 - index_size, index_size)) if index_size else b""
        rows = np.frombuffer(index, "<i8").reshape(-1, 3)
        self.doc_ids = [None if null else doc_id for doc_id, null, _ in rows.tolist()]
        self.ends = np.cumsum(rows[:, 2])
        self.frame_at = np.concatenate([[0], np.cumsum(self.frames[:, 0])])
        self.frame_ids = np.concatenate([[0], np.cumsum(self.frames[:, 1] // 4)])
        self.frame: tuple[int, np.ndarray] = (-1, np.zeros(0, "<u4"))

    def _at(self, offset: int, size: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(size)

    def _frame(self, number: int) -> np.ndarray:
        if self.frame[0] != number:
            packed, size, checksum = self.frames[number].tolist()
            raw = zstandard.ZstdDecompressor().decompress(self._at(int(self.frame_at[number]), packed), max_output_size=size)
            if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != checksum:
                raise ValueError(f"frame {number} does not match its checksum")
            self.frame = (number, np.frombuffer(raw, "<u4"))
        return self.frame[1]

    def document(self, position: int) -> np.ndarray:
        """The ids of the document at this position, with the end id. No document spans two frames."""
        end = int(self.ends[position])
        start = int(self.ends[position - 1]) if position else 0
        number = int(np.searchsorted(self.frame_ids, start, "right")) - 1
        first = int(self.frame_ids[number])
        return self._frame(number)[start - first : end - first]


def _writer(tokenizer_json, folder: str, file_tokens: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, number = encoder_of(tokenizer_json.value), TaskContext.get().partitionId(), 0

        def written(writer: TokenFileWriter) -> pa.RecordBatch:
            part = (task << 32) + number
            name = write_new(folder, f"tokens-{task:06d}-{number:04d}", writer.finish())
            return pa.RecordBatch.from_pydict({"part": [part], "file": [name], "n_tokens": [writer.n_tokens]})

        writer = TokenFileWriter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                writer.add(doc_id, np.append(encoder.encode(text), np.uint32(END_ID)))
                if writer.n_tokens >= file_tokens:
                    yield written(writer)
                    writer, number = TokenFileWriter(), number + 1
        if writer.documents:
            yield written(writer)

    return write


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str | None = None, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode all documents into files; returns ``part, file, n_tokens, start``, one row a file.

    ``start`` counts the ids in all files before this one. The files lie in ``folder``, by default
    a new one in the shared work folder, and close once they hold ``file_tokens`` ids.
    """
    spark = documents.sparkSession
    folder = folder or fresh_dir(spark, "llm", "tokens")
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = spark.sparkContext.broadcast(file.read())
    text = F.col("text").cast("string")
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    files = stored(rows.mapInArrow(_writer(tokenizer_json, folder, file_tokens), "part bigint, file string, n_tokens bigint"), "files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
            with open_file(name) as file:
                reader = TokenFileReader(file)
                checksums = [zlib.crc32(reader.document(i)) for i in range(len(reader.doc_ids))]
            starts = start + np.concatenate([[0], reader.ends[:-1]])
            columns = [reader.doc_ids, starts, np.diff(reader.ends, prepend=0), checksums]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in columns], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )


def read_digests(files: DataFrame) -> DataFrame:
    """Every document in the files: where it starts among all ids, its length and checksum."""
    # The list of files is short but reading them isn't, so each gets a task.
    spread = files.repartition(max(1, files.count()), "part")
    return spread.mapInArrow(_digests, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    return read_digests(write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file()))
