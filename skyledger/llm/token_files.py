"""Read and write a corpus as Simple-8b token files, sorted by ascending ``doc_id``.

``shards/`` has one file per task. Each file is a sequence of frames, and documents never span frames.
All numbers are little-endian, and each frame is padded to a multiple of eight bytes:

    header           magic bytes "S8BTOK01", then int64 counts: documents, blocks, words, escapes, bytes per escape
    doc ids          int64, one per document
    id offsets       int64, each document's offset into the frame's token ids, followed by the total count
    word offsets     int64, each block's offset into the words, followed by the total count
    escape offsets   int64, each block's offset into the escapes, followed by the total count
    words            uint64
    escapes          uint16 or uint32

``index/`` is a Parquet table with one row per frame. Each task attempt writes a uniquely named file,
and Spark commits the index rows of only one attempt. A lost executor can therefore leave an orphaned
file, but readers never use it.
"""

import struct
import uuid
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import simple8b
from skyledger.llm.batches import pack, slice_text_batches
from skyledger.llm.frames import (
    Batches,
    map_batches,
    deduplicate_by_id,
    select_texts,
    with_preceding_total,
)
from skyledger.llm.tokenizing import TOKENIZING_BYTES, shared_encoder
from skyledger.sources.files import qualify_path, make_folder, resolve_arrow_path

_MAGIC_BYTES = b"S8BTOK01"
_HEADER = struct.Struct("<8s5q")
_INDEX_SCHEMA = "shard long, file string, position long, size long, first_doc_id long, last_doc_id long, n_tokens long"


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, eos_token_id: int
) -> None:
    """Tokenize the documents, append ``eos_token_id`` to each, and write them to a path with no existing corpus.

    Null or empty text produces only the EOS token. Rows with a null id are dropped, and duplicate ids keep
    the lexicographically greatest text. Texts are never truncated, other columns are ignored,
    and empty input produces an empty index.
    """
    spark = documents.sparkSession
    shards = f"{qualify_path(spark, path)}/shards"
    make_folder(spark, shards)
    sorted_texts = (
        deduplicate_by_id(select_texts(documents))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    index = map_batches(
        sorted_texts,
        partial(_write_shard, shards, tokenizer, eos_token_id),
        _INDEX_SCHEMA,
    )
    index.write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``."""
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    frames = with_preceding_total(
        index, "start", F.col("n_tokens"), [], F.col("shard"), ["position"]
    )
    # Index rows are tiny but expensive to process, so set the partition count to stop AQE coalescing by size.
    partitioned_frames = frames.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "first_doc_id"
    )
    read_frames = partial(_read_frames, f"{qualify_path(spark, path)}/shards")
    return map_batches(
        partitioned_frames,
        read_frames,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def serialize_frame(
    doc_ids: np.ndarray, id_offsets: np.ndarray, encoded: simple8b.EncodedIds
) -> bytes:
    """Serialize a frame in the binary format described in the module docstring."""
    n_blocks = len(encoded.word_offsets) - 1
    escape_width = encoded.escapes.itemsize
    tables = np.concatenate(
        [doc_ids, id_offsets, encoded.word_offsets, encoded.escape_offsets]
    )
    sections = (
        tables.astype("<i8"),
        encoded.words.astype("<u8"),
        encoded.escapes.astype(f"<u{escape_width}"),
    )
    header = _HEADER.pack(
        _MAGIC_BYTES,
        len(doc_ids),
        n_blocks,
        len(encoded.words),
        len(encoded.escapes),
        escape_width,
    )
    return b"".join(
        [
            header,
            *(section.tobytes() for section in sections),
            bytes(-encoded.escapes.nbytes % 8),
        ]
    )


def parse_frame(frame: bytes) -> tuple[np.ndarray, np.ndarray, simple8b.EncodedIds]:
    """Parse a frame written by ``serialize_frame``. Does not require Spark, so training data loaders can use it."""
    magic, n_docs, n_blocks, n_words, n_escapes, escape_width = _HEADER.unpack_from(
        frame
    )
    if magic != _MAGIC_BYTES:
        raise ValueError("This is not a frame of a token file.")
    section_ends = np.cumsum([n_docs, n_docs + 1, n_blocks + 1, n_blocks + 1, n_words])
    values = np.frombuffer(frame, "<i8", section_ends[-1], _HEADER.size)
    doc_ids, id_offsets, word_offsets, escape_offsets, words = np.split(
        values, section_ends[:-1]
    )
    escapes = np.frombuffer(
        frame, f"<u{escape_width}", n_escapes, _HEADER.size + values.nbytes
    )
    encoded = simple8b.EncodedIds(
        int(id_offsets[-1]), words.view("<u8"), escapes, word_offsets, escape_offsets
    )
    return doc_ids, id_offsets, encoded


def _write_shard(
    shards: str, tokenizer: str, eos_token_id: int, batches: Batches
) -> Batches:
    slices = slice_text_batches(batches, TOKENIZING_BYTES)
    first_batch = next(slices, None)
    if first_batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_name = f"{shard_id:06d}-{uuid.uuid4().hex}.s8b"
    file_system, shard_dir = resolve_arrow_path(shards)
    index_rows = []
    with file_system.open_output_stream(f"{shard_dir}/{file_name}") as file:
        for batch in chain([first_batch], slices):
            doc_ids = batch["doc_id"].to_numpy()
            token_ids, offsets = shared_encoder(tokenizer).encode(
                batch["text"], eos_token_id
            )
            frame = serialize_frame(doc_ids, offsets, simple8b.encode(token_ids))
            location = {
                "shard": shard_id,
                "file": file_name,
                "position": file.tell(),
                "size": len(frame),
            }
            index_rows.append(
                {
                    **location,
                    "first_doc_id": doc_ids[0],
                    "last_doc_id": doc_ids[-1],
                    "n_tokens": len(token_ids),
                }
            )
            file.write(frame)
    yield pa.RecordBatch.from_pylist(index_rows)


def _read_frames(shards: str, batches: Batches) -> Batches:
    file_system, shard_dir = resolve_arrow_path(shards)
    for index_row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{shard_dir}/{index_row['file']}") as file:
            doc_ids, offsets, encoded = parse_frame(
                file.read_at(index_row["size"], index_row["position"])
            )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": index_row["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pack(simple8b.decode(encoded), offsets),
            }
        )
