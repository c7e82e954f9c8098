"""Store a tokenised corpus as binary files with random access to individual documents.

Each document's token ids form one Zstandard frame. Short documents compress poorly on their own, so
all frames share a dictionary trained on the packed ids of a sample. An archive directory contains:

- ``dictionary.zstd``: the compression dictionary;
- ``archive.json``: the SHA-256 hashes of the dictionary and tokenizer, and the token id width;
- ``data/*.zst``: a skippable frame with the dictionary's hash, then the document frames by
  ascending id. ``zstd -d -D dictionary.zstd`` decompresses a file to raw little-endian ids;
- ``index``: a Parquet table of each document's ``file``, frame ``offset`` and ``n_bytes``,
  ``n_tokens``, and token offset within the file (``first_token``);
- ``files``: a Parquet table of the cumulative token count before each file, in file name order.

``archive.json`` is written last. Each task attempt writes its own data file, and only files listed
in the index are read, so a lost executor leaves at worst an orphaned file.
"""

import hashlib
import json
import math
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.llm.columns import whole_text
from formcast.llm.encoding import Encoder
from formcast.llm.samples import sample_by_hash
from formcast.llm.words import chunks, lengths_to_offsets
from formcast.sources import files
from formcast.sources.task_files import open_folder

MAX_DICTIONARY_BYTES = 110 << 10
MAX_DICTIONARY_ROWS = 4000
FILE_TEXT_BYTES = 128 << 20

# Longer texts barely benefit from a dictionary, so they are excluded from its training sample.
_SHORT_TEXT_BYTES = 8 << 10

_ENCODE_BATCH_BYTES = 8 << 20
_READ_BATCH_BYTES = 4 << 20
_COMPRESSION_LEVEL = 3
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50

_INDEX_SCHEMA = "doc_id long, file string, offset long, n_bytes long, first_token long, n_tokens long"
_FILES_SCHEMA = "file string, tokens_before long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, ids binary"


class _Tokenizer(NamedTuple):
    vocabulary: Broadcast
    end_id: int
    literal_specials: bool

    def load(self) -> Encoder:
        return Encoder(self.vocabulary.value, self.end_id, self.literal_specials)


def _build_header(dictionary: bytes) -> bytes:
    digest = hashlib.sha256(dictionary).digest()
    return struct.pack("<II", _SKIPPABLE_FRAME_MAGIC, len(digest)) + digest


def _train_dictionary(examples: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary of up to ``max_bytes``, using the raw examples if there are too few."""
    try:
        return zstandard.train_dictionary(
            max_bytes, examples, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return (bytes(8) + b"".join(examples))[:max_bytes]


def _write_file(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    tokenizer: _Tokenizer,
    dictionary: bytes,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to one file and yield their index rows."""
    sub_batches = (
        batch[chunk]
        for batch in batches
        for chunk in chunks(batch["text"], _ENCODE_BATCH_BYTES)
    )
    if (first_batch := next(sub_batches, None)) is None:
        return
    encoder = tokenizer.load()
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_checksum=True, write_dict_id=False
    )
    file_system, data_dir = open_folder(uri)
    file_name = (
        f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}.zst"
    )
    with file_system.open_output_stream(
        f"{data_dir}/{file_name}", compression=None
    ) as file:
        byte_offset, token_offset = file.write(_build_header(dictionary)), 0
        for sub_batch in chain([first_batch], sub_batches):
            packed_ids = encoder.encode(sub_batch["text"])
            frames = list(map(compressor.compress, packed_ids))
            file.write(b"".join(frames))
            byte_offsets = byte_offset + lengths_to_offsets(list(map(len, frames)))
            token_offsets = (
                token_offset
                + lengths_to_offsets(list(map(len, packed_ids))) // encoder.id_bytes
            )
            byte_offset, token_offset = byte_offsets[-1], token_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"],
                    "file": pa.repeat(file_name, len(sub_batch)),
                    "offset": byte_offsets[:-1],
                    "n_bytes": np.diff(byte_offsets),
                    "first_token": token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                }
            )


def _read_frames(
    batches: Iterator[pa.RecordBatch], uri: str, dictionary: bytes, id_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Read the documents for sorted index rows, coalescing nearby frames into a single read."""
    file_system, data_dir = open_folder(uri)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    header = _build_header(dictionary)
    entries = (row for batch in batches for row in batch.to_pylist())
    for file_name, file_entries in groupby(entries, lambda row: row["file"]):
        with file_system.open_input_file(f"{data_dir}/{file_name}") as file:
            if file.read(len(header)) != header:
                raise ValueError(
                    f"{file_name} was not written with the archive's dictionary"
                )
            for _, range_entries in groupby(
                file_entries, lambda row: row["offset"] // _READ_BATCH_BYTES
            ):
                rows = list(range_entries)
                start, end = rows[0]["offset"], rows[-1]["offset"] + rows[-1]["n_bytes"]
                data = memoryview(file.read_at(end - start, start))
                for row in rows:
                    frame = data[row["offset"] - start :][: row["n_bytes"]]
                    ids = np.frombuffer(decompressor.decompress(frame), f"<u{id_bytes}")
                    row["ids"] = ids.astype("<u4").tobytes()
                fields = {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
                yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))


@dataclass(frozen=True)
class TokenArchive:
    """Reader for an archive written to ``folder`` by :func:`write_token_archive`."""

    spark: SparkSession
    folder: str

    def description(self) -> dict:
        """Return the archive metadata.

        Keys: ``dictionary_sha256``, ``tokenizer_sha256``, ``id_bytes``, ``end_id`` and ``n_files``.
        """
        if not files.exists(self.spark, f"{self.folder}/archive.json"):
            raise FileNotFoundError(f"There is no complete archive at {self.folder}")
        return json.loads(files.read_bytes(self.spark, f"{self.folder}/archive.json"))

    def index(self) -> DataFrame:
        """Return the index with each document's global token offset as ``start``."""
        index = self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")
        joined = index.join(
            self.spark.read.schema(_FILES_SCHEMA).parquet(f"{self.folder}/files"),
            "file",
        )
        return joined.selectExpr(*index.columns, "tokens_before + first_token AS start")

    def read(self, condition: Column | str = "true") -> DataFrame:
        """Read ``doc_id``, ``start`` and ``ids`` (little-endian uint32) from the data files.

        Only frames whose :meth:`index` rows match ``condition`` are decoded. A mismatched
        dictionary or a corrupt frame raises an error.
        """
        metadata = self.description()
        dictionary = files.read_bytes(self.spark, f"{self.folder}/dictionary.zstd")
        if hashlib.sha256(dictionary).hexdigest() != metadata["dictionary_sha256"]:
            raise ValueError(
                f"The dictionary in {self.folder} is not the one that was written"
            )
        uri = files.to_qualified_uri(self.spark, f"{self.folder}/data")
        read_partition = partial(
            _read_frames, uri=uri, dictionary=dictionary, id_bytes=metadata["id_bytes"]
        )
        entries = self.index().filter(condition).drop("first_token", "n_tokens")
        # Set the partition count explicitly: the index is far smaller than the data it references.
        partitioned = entries.repartitionByRange(metadata["n_files"], "start")
        return partitioned.sortWithinPartitions("start").mapInArrow(
            read_partition, _DOCUMENTS_SCHEMA
        )


def _sample_dictionary_examples(
    texts: DataFrame, tokenizer: _Tokenizer, max_rows: int
) -> tuple[list[bytes], float]:
    """Return the packed ids of a sample's short texts and the mean byte size of all its texts."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = tokenizer.load()
        return (pa.array(encoder.encode(batch), pa.binary()) for batch in batches)

    with_size = texts.withColumn("size", F.octet_length("text"))
    short_texts = with_size.withColumn(
        "text", F.expr(f"if(size <= {_SHORT_TEXT_BYTES}, text, '')")
    )
    sample = sample_by_hash(short_texts, "doc_id", max_rows)
    rows = sample.select(
        "size", F.arrow_udf(encode, "binary")("text").alias("ids")
    ).collect()
    examples = [bytes(row.ids) for row in rows if row.size <= _SHORT_TEXT_BYTES]
    return examples, sum(row.size for row in rows) / max(len(rows), 1)


def write_token_archive(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    literal_specials: bool = False,
    dictionary_rows: int = MAX_DICTIONARY_ROWS,
    dictionary_bytes: int = MAX_DICTIONARY_BYTES,
    file_text_bytes: int = FILE_TEXT_BYTES,
) -> TokenArchive:
    """Tokenise each full text with an :class:`Encoder` and write the ids to a new ``folder``.

    The dictionary is trained on at most ``dictionary_rows`` documents. Each file covers up to about
    ``file_text_bytes`` of text. Executors must be able to open the directory through Arrow.

    A null or empty text encodes to just ``end_id``. Rows are not deduplicated. Null ids sort first,
    and rows with the same id are ordered by a hash of their text. Empty input produces an empty
    archive. Only the ``doc_id`` and ``text`` columns are read.
    """
    spark = documents.sparkSession
    vocabulary = Path(tokenizer_file).read_bytes()
    if not 0 <= end_id < 1 << 32:
        raise ValueError(f"An id must fit 32 unsigned bits: {end_id}")
    if files.exists(spark, folder):
        raise FileExistsError(f"An archive needs a new folder: {folder}")
    tokenizer = _Tokenizer(
        spark.sparkContext.broadcast(vocabulary), end_id, literal_specials
    )
    texts = documents.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    examples, mean_bytes = _sample_dictionary_examples(
        texts, tokenizer, dictionary_rows
    )
    dictionary = _train_dictionary(examples, dictionary_bytes)
    files.write_bytes(spark, f"{folder}/dictionary.zstd", dictionary)

    cores = spark.sparkContext.defaultParallelism
    n_files = cores * max(
        math.ceil(texts.count() * mean_bytes / (file_text_bytes * cores)), 1
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    files.make_folder(spark, f"{folder}/data")
    uri = files.to_qualified_uri(spark, f"{folder}/data")
    write_partition = partial(
        _write_file, uri=uri, tokenizer=tokenizer, dictionary=dictionary
    )
    sorted_texts.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )

    file_tokens = F.sum("n_tokens")
    tokens_before = (
        F.sum(file_tokens).over(Window.orderBy("file")) - file_tokens
    ).alias("tokens_before")
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    index.groupBy("file").agg(tokens_before).write.parquet(f"{folder}/files")
    metadata = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(vocabulary).hexdigest(),
        "id_bytes": tokenizer.load().id_bytes,
        "end_id": end_id,
        "n_files": n_files,
    }
    files.write_bytes(
        spark, f"{folder}/archive.json", json.dumps(metadata, indent=1).encode()
    )
    return TokenArchive(spark, folder)
