"""Write a corpus as binary token shards, pre-shuffled into training order.

Documents are concatenated into one stream of token ids and packed into fixed-length sequences. A
keyed permutation assigns each sequence a *slot* (its position in training order), and each range of
slots is written to one fixed-stride file. A trainer reads the files sequentially and can resume
from any step with a single seek.

Token ids are shuffled once and the text is never shuffled. The first pass counts each document's
tokens and records which task read it. In the second pass, each task loads its documents' offsets.
"""

import json
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import tiktoken
import zstandard
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    pmod,
    spark_partition_id,
    split,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coursepulse.llm.batches import map_batches
from coursepulse.llm.corpus import row_key, whole_text
from coursepulse.llm.feistel import permute
from coursepulse.llm.pre_tokens import make_batch_encoder
from coursepulse.operators.reuse import checkpoint
from coursepulse.storage import Folder

MANIFEST = "manifest.json"
INDEX = "index.parquet"
OFFSETS = "offsets.parquet"
INPUT_CHANGED_MESSAGE = (
    "the documents or their partitioning changed between the passes; store them first"
)
STREAM_BLOCKS = 4096
# No pre-token mixes punctuation and letters like this, so it is a safe delimiter for batch encoding.
DIVIDER = "<|x|>"
PIECE_SCHEMA = (
    "sequence_no bigint, position int, doc_id bigint, packed binary, slot bigint"
)
INDEX_SCHEMA = (
    "slot bigint, shard bigint, byte_offset bigint, sequence_no bigint, n_tokens int,"
    " doc_ids array<bigint>, doc_starts array<int>, crc32 bigint"
)

Encoder = Callable[[pa.Array], pa.Array]


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot, stored as the manifest."""

    key: str
    sequence_length: int
    sequences_per_shard: int
    id_bytes: int
    separator_id: int
    n_tokens: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    def locate(self, slot: int) -> tuple[int, int]:
        """Return the shard number of ``slot`` and its byte offset within that shard."""
        shard, row = divmod(slot, self.sequences_per_shard)
        return shard, row * self.stride


def shard_name(shard: int) -> str:
    """Return the file name for a shard."""
    return f"shard-{shard:08d}.bin"


def _make_document_encoder(
    ranks: dict[bytes, int], separator_id: int, id_bytes: int
) -> Encoder:
    specials = {DIVIDER: separator_id}
    separator = separator_id.to_bytes(id_bytes, "little")
    bpe = tiktoken.Encoding(
        "", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens=specials
    )

    def encode_pre_tokens(pre_tokens: pa.Array) -> pa.Array:
        joined = DIVIDER.join([*pre_tokens.cast(pa.large_string()).to_numpy(False), ""])
        ids = bpe.encode_to_numpy(joined, allowed_special={DIVIDER}).astype(
            f"<u{id_bytes}"
        )
        boundaries = np.flatnonzero(ids == separator_id)
        offsets = (
            np.append(0, boundaries - np.arange(len(boundaries))).astype(np.int32)
            * id_bytes
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.delete(ids, boundaries)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(pre_tokens), buffers)

    encode = make_batch_encoder(encode_pre_tokens)
    return lambda texts: pc.binary_join_element_wise(encode(texts), separator, b"")


def _compute_stream_offsets(
    texts: DataFrame, make_encoder: Callable[[], Encoder], id_bytes: int
) -> tuple[DataFrame, int]:
    """Return each distinct row's stream ``offset`` and first ``task``, plus the total token count.

    Offsets are prefix sums within a fixed number of hash blocks; only the block totals are
    collected to the driver.
    """

    def make_token_counter() -> Callable[[pa.Array], pa.Array]:
        encode = make_encoder()
        return lambda batch: pc.divide(pc.binary_length(encode(batch)), id_bytes)

    n_tokens = map_batches(make_token_counter, "bigint", col("text"))
    token_counts = checkpoint(
        texts.withColumn("n_tokens", n_tokens)
        .groupBy("row_key", "doc_id", "n_tokens")
        .agg(F.min("task").alias("task"))
        .withColumn("block", pmod(xxhash64("row_key"), lit(STREAM_BLOCKS)).cast("int"))
    )
    block_totals = dict(token_counts.groupBy("block").sum("n_tokens").collect())
    starts = [
        0,
        *accumulate(block_totals.get(block, 0) for block in range(STREAM_BLOCKS)),
    ]
    block_starts = split(lit(",".join(map(str, starts))), ",").cast("array<bigint>")
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("block").orderBy("row_key")
    )
    offset = get(block_starts, "block") + running_total - col("n_tokens")
    return token_counts.withColumn("offset", offset).drop("block"), starts[-1]


def _read_task_offsets(uri: str, task: int) -> dict[bytes, int]:
    """Read the offsets of the rows assigned to a task; empty if the task has only duplicates."""
    fs, folder = FileSystem.from_uri(uri)
    path = f"{folder}/{OFFSETS}/task={task}"
    if fs.get_file_info(path).type == FileType.NotFound:
        return {}
    table = pq.read_table(
        path, columns=["row_key", "offset"], filesystem=fs, use_threads=False
    )
    return dict(zip(*table.to_pydict().values()))


def _split_into_pieces(
    texts: DataFrame, make_encoder: Callable[[], Encoder], uri: str, layout: ShardLayout
) -> DataFrame:
    """Split each document's token ids at sequence boundaries and compress them for the shuffle."""
    schema = to_arrow_schema(StructType.fromDDL(PIECE_SCHEMA))
    schema_without_slot = schema.remove(schema.get_field_index("slot"))

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_encoder()
        compress = zstandard.ZstdCompressor(level=1).compress
        get_task_offsets = lru_cache(1)(partial(_read_task_offsets, uri))
        for batch in batches:
            rows, columns = [], [
                *batch.drop_columns("text").columns,
                encode(batch["text"]),
            ]
            for task, key, doc_id, ids in zip(
                *(column.to_pylist() for column in columns)
            ):
                if (offset := get_task_offsets(task).pop(key, None)) is None:
                    continue
                remaining = memoryview(ids)
                sequence_no, position = divmod(offset, layout.sequence_length)
                while remaining:
                    free_bytes = layout.stride - position * layout.id_bytes
                    rows.append(
                        (
                            sequence_no,
                            position,
                            doc_id,
                            compress(remaining[:free_bytes]),
                        )
                    )
                    remaining = remaining[free_bytes:]
                    sequence_no = sequence_no + 1
                    position = 0
            if rows:
                pieces = pa.record_batch(list(zip(*rows)), schema=schema_without_slot)
                slots = permute(
                    pieces["sequence_no"].to_numpy(), layout.n_sequences, layout.key
                )
                yield pieces.append_column("slot", pa.array(slots))

    return texts.select("task", "row_key", "doc_id", "text").mapInArrow(
        split_partition, PIECE_SCHEMA
    )


def _write_shard(
    stream: pa.NativeFile, pieces: Iterable[dict], layout: ShardLayout
) -> list[tuple]:
    """Assemble sorted pieces into sequences, write them, and return their index rows."""
    decompress = zstandard.ZstdDecompressor().decompress
    separator = layout.separator_id.to_bytes(layout.id_bytes, "little")
    index_rows = []
    for (slot, sequence_no), group in groupby(
        pieces, itemgetter("slot", "sequence_no")
    ):
        doc_ids, starts, compressed = zip(
            *map(itemgetter("doc_id", "position", "packed"), group)
        )
        data = b"".join(map(decompress, compressed))
        n_tokens = len(data) // layout.id_bytes
        remaining_tokens = layout.n_tokens - sequence_no * layout.sequence_length
        if n_tokens != min(remaining_tokens, layout.sequence_length):
            raise ValueError(INPUT_CHANGED_MESSAGE)
        data += separator * (layout.sequence_length - n_tokens)
        stream.write(data)
        location = (slot, *layout.locate(slot), sequence_no)
        index_rows.append((*location, n_tokens, doc_ids, starts, zlib.crc32(data)))
    return index_rows


def _write_shards(pieces: DataFrame, uri: str, layout: ShardLayout) -> DataFrame:
    """Repartition by slot range so that each shard is streamed to its file by a single task."""
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_pieces in groupby(rows, itemgetter("shard")):
            # Rename only once the file is complete. Task retries write identical bytes.
            temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, buffer_size=2**20) as stream:
                index_rows = _write_shard(stream, shard_pieces, layout)
            fs.move(temp_path, f"{folder}/{shard_name(shard)}")
            yield pa.record_batch(list(zip(*index_rows)), schema=schema)

    n_shards = max(1, -(-layout.n_sequences // layout.sequences_per_shard))
    n_partitions = min(
        n_shards, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        pieces.withColumn("shard", expr(f"slot div {layout.sequences_per_shard}"))
        .repartitionById(
            n_partitions, expr(f"int(shard * {n_partitions} div {n_shards})")
        )
        .sortWithinPartitions("slot", "position")
        .mapInArrow(write_partition, INDEX_SCHEMA)
    )


def write_training_shards(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    output_dir: str,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
) -> DataFrame:
    """Write shards, their index and a manifest to ``output_dir``, which must be new or empty.

    Each document ends with a separator token (the largest vocabulary id plus one), which also pads
    the last sequence. Null or empty text produces only the separator. Rows are deduplicated on id
    and text. Token ids are little-endian, 16-bit if they fit and 32-bit otherwise. The output bytes
    depend only on the documents and parameters, not on row order or partitioning.

    Returns the index: each sequence's ``slot``, ``shard``, ``byte_offset``, ``sequence_no`` in the
    stream, ``n_tokens`` excluding padding, ``doc_ids`` with their ``doc_starts``, and ``crc32``.

    The input is scanned twice, to count and to write, to avoid materializing a copy of the corpus.
    Both scans must produce the same partitions, as a stored table does, or the job fails. The
    manifest is written last. Other columns are ignored, and empty input produces no shards.
    """
    if sequence_length < 1 or sequences_per_shard < 1:
        raise ValueError("sequence_length and sequences_per_shard must be positive")
    spark = documents.sparkSession
    folder = Folder(spark, output_dir)
    if folder.names():
        raise FileExistsError(f"{output_dir} is not empty")
    folder.create()
    broadcast_ranks = spark.sparkContext.broadcast(dict(ranks))
    separator_id = max(ranks.values()) + 1
    id_bytes = 2 if separator_id < 2**16 else 4

    def make_encoder() -> Encoder:
        return _make_document_encoder(broadcast_ranks.value, separator_id, id_bytes)

    texts = documents.select(
        spark_partition_id().alias("task"),
        row_key().alias("row_key"),
        "doc_id",
        whole_text().alias("text"),
    )
    offsets, n_tokens = _compute_stream_offsets(texts, make_encoder, id_bytes)
    offsets.repartition("task").write.partitionBy("task").parquet(folder.child(OFFSETS))
    layout = ShardLayout(
        key, sequence_length, sequences_per_shard, id_bytes, separator_id, n_tokens
    )
    pieces = _split_into_pieces(texts, make_encoder, folder.uri, layout)
    _write_shards(pieces, folder.uri, layout).write.parquet(folder.child(INDEX))
    index = spark.read.schema(INDEX_SCHEMA).parquet(folder.child(INDEX))
    if index.count() != layout.n_sequences:
        raise ValueError(INPUT_CHANGED_MESSAGE)
    folder.write_text(MANIFEST, json.dumps(asdict(layout), indent=2))
    return index


def read_sequences(uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield training sequences from a directory URI or absolute path, starting at ``first_slot``."""
    fs, folder = FileSystem.from_uri(uri)
    with fs.open_input_stream(f"{folder}/{MANIFEST}") as stream:
        layout = ShardLayout(**json.loads(stream.read()))
    slot = first_slot
    while slot < layout.n_sequences:
        shard, byte_offset = layout.locate(slot)
        end_slot = min((shard + 1) * layout.sequences_per_shard, layout.n_sequences)
        with fs.open_input_file(f"{folder}/{shard_name(shard)}") as file:
            file.seek(byte_offset)
            for _ in range(slot, end_slot):
                data = file.read(layout.stride)
                yield np.frombuffer(
                    data, f"<u{layout.id_bytes}", layout.sequence_length
                )
        slot = end_slot
