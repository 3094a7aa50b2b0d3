"""Parallel reads and writes of a corpus stored as a directory of bit-packed token files (``token_file.py``).

Documents are range-partitioned by id and each task streams one file. Files are written to a temporary
path and renamed on completion, and task retries are idempotent. The Parquet table ``manifest``, which
Spark commits last, lists the files. Tasks access the directory through ``pyarrow.fs``.
"""

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.filesystem import Folder
from tillbook.llm import ragged
from tillbook.llm.keys import KeyedDocuments
from tillbook.llm.token_file import TokenFileReader, TokenFileWriter, get_bit_width
from tillbook.llm.vocabulary import TokenizerFile, library_encoder
from tillbook.llm.workers import Columns, map_partitions

_MANIFEST_SCHEMA = "part int, file string, n_documents long, n_tokens long"
_IDS_PER_READ = 2**20


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode each full text with the tokenizers library, append ``end_id``, and write the ids to a new directory.

    Documents are sorted by ascending ``doc_id``, nulls last, with ties broken by a hash of the text.
    Duplicate rows are all written, a null or empty text is written as just ``end_id``, and empty input
    produces an empty manifest. Long texts span multiple blocks. Other columns are ignored.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.exists():
        raise FileExistsError(f"{path} exists already")
    tokenizer_file = TokenizerFile(docs.sparkSession, tokenizer_path)
    uri = folder.uri
    bit_width = get_bit_width(max(tokenizer_file.n_ids, end_id + 1))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        task_context, (fs, root) = TaskContext.get(), _resolve_filesystem(uri)
        file_name = f"part-{task_context.partitionId():06}.tok"
        temp_path = f"{root}/.{file_name}.{task_context.taskAttemptId()}"
        fs.create_dir(root)
        with fs.open_output_stream(temp_path) as stream:
            writer = TokenFileWriter(stream, bit_width)
            for batch in chain([first_batch], batches):
                ids, offsets = ragged.flatten_lists(
                    tokenizer_file.load(library_encoder).encode(batch["text"])
                )
                ids_with_eos = ragged.to_list_array(
                    np.insert(ids, offsets[1:], end_id),
                    offsets + np.arange(len(offsets)),
                )
                writer.append(batch["doc_id"], ids_with_eos)
            n_documents, n_tokens = writer.finish()
        fs.move(temp_path, f"{root}/{file_name}")
        yield [task_context.partitionId()], [file_name], [n_documents], [n_tokens]

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.make_valid_utf8("text").alias("text"),
    )
    keyed_texts = (
        KeyedDocuments(texts)
        .told_apart("repeat")
        .withColumn("content", F.xxhash64("text"))
    )
    sorted_texts = keyed_texts.orderBy(F.asc_nulls_last("doc_id"), "content", "repeat")
    map_partitions(sorted_texts, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory as one row per document: ``doc_id``, ``start`` (global token offset), ``ids`` and ``crc32``.

    ``crc32`` is the checksum of the unpacked ids as little-endian 32-bit integers.
    """
    uri = Folder(spark, path).uri
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    # An unpartitioned window is safe here: the manifest has one row per write task, regardless of document count.
    files = manifest.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, root = _resolve_filesystem(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as stream:
                yield from _iter_document_batches(
                    TokenFileReader(stream), entry["start"]
                )

    output_schema = "doc_id long, start long, ids array<int>, crc32 long"
    return map_partitions(
        files.repartition(max(1, manifest.count())), read_files, output_schema
    )


def _iter_document_batches(
    reader: TokenFileReader, file_start: int
) -> Iterator[Columns]:
    for chunk in ragged.chunk_slices(reader.offsets, _IDS_PER_READ):
        starts = reader.offsets[chunk.start : chunk.stop + 1]
        ids, offsets = reader.read(starts[0], starts[-1]), starts - starts[0]
        checksums = [
            zlib.crc32(doc_tokens)
            for doc_tokens in np.split(ids.astype("<u4"), offsets[1:-1])
        ]
        yield reader.doc_ids[chunk], file_start + starts[:-1], ragged.to_list_array(
            ids, offsets
        ), checksums


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop uses the s3a and s3n URI schemes, whereas Arrow expects s3.
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
