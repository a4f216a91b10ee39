"""Sequence packing: concatenate tokenized documents and split them into fixed-length training sequences."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from surveil.llm.arrays import (
    binary_column,
    flat_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from surveil.llm.tasks import WorkerSingleton, iter_slices, sanitize_text
from surveil.llm.vocabulary import id_type
from surveil.llm.word_encoder import WordEncoder
from surveil.sources.scratch import checkpoint

SEQUENCE_LENGTH = 4096
_SLICE_SIZE = 2 << 20
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame, tokenizer: str | Path, eos_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack them into sequences of ``length`` tokens.

    Returns one row per piece, the part of a document that falls in one sequence: ``doc_id``, the piece's ``start``
    and ``length`` within the document, the document's token count ``doc_tokens``, the ``sequence_id``, the ``offset``
    within that sequence, and the token ``ids`` as little-endian 32-bit integers. Only the last sequence may be short.

    The first pass tokenizes each partition and checkpoints the ids with their partition-local offsets. A cumulative
    sum of partition token counts converts these to global offsets, and the second pass splits at sequence boundaries.
    Neither text nor token ids are shuffled. Counts and ids come from the same checkpoint, so they stay consistent
    across task retries. Documents are packed in input partition and row order; sort the input to control the order.

    Null or empty text produces only ``eos_id``, and long documents span multiple pieces. Every row is packed, even
    with a null or duplicate ``doc_id``. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if length < 1 or eos_id < 0:
        raise ValueError("length must be positive and end_id not negative")
    tokenizer_json = Path(tokenizer).read_text(encoding="utf-8")
    dtype = np.promote_types(WordEncoder(tokenizer_json).dtype, id_type(eos_id + 1))
    encoded = checkpoint(
        _encode(
            docs,
            WorkerSingleton(docs.sparkSession, WordEncoder, tokenizer_json),
            eos_id,
            dtype,
        )
    )
    # One row per first-pass task, so the unpartitioned window and the broadcast both stay small.
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    base_offsets = totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - col("total")).alias("base"),
    )
    with_offsets = encoded.join(broadcast(base_offsets), "part").withColumn(
        "place", col("base") + col("place")
    )
    return with_offsets.select("doc_id", "place", "doc_tokens", "ids").mapInArrow(
        lambda batches: (
            _split_at_sequence_boundaries(batch[row_slice], length, dtype)
            for batch in batches
            for row_slice in iter_slices([batch["ids"]])
        ),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``n_tokens``, piece ``boundaries`` and padded ``ids``."""
    piece_struct = struct("offset", "length", "doc_id", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece_struct)).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
        rpad(ids, 4 * length, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
    )


def _encode(
    docs: DataFrame, encoder: WorkerSingleton, eos_id: int, dtype: np.dtype
) -> DataFrame:
    """Return each document's token ``ids``, token count, partition (``part``) and offset within it (``place``)."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_tokens = 0
        for batch in batches:
            for row_slice in iter_slices([batch["text"]], _SLICE_SIZE):
                ids, offsets = encoder.get().encode(batch["text"][row_slice])
                ids = np.insert(ids.astype(dtype), offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "place": total_tokens + offsets[:-1],
                        "doc_tokens": np.diff(offsets),
                        "ids": binary_column(ids, offsets).cast(pa.binary()),
                    }
                )
                total_tokens += len(ids)

    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), sanitize_text())
    encoded = texts.mapInArrow(
        encode_partition, "doc_id long, place long, doc_tokens long, ids binary"
    )
    return encoded.withColumn("part", spark_partition_id())


def _split_at_sequence_boundaries(
    batch: pa.RecordBatch, length: int, dtype: np.dtype
) -> pa.RecordBatch:
    """Split documents into pieces wherever the global token offset is a multiple of ``length``."""
    doc_start = batch["place"].to_numpy()
    n_tokens = batch["doc_tokens"].to_numpy()
    first_sequence = doc_start // length
    last_sequence = (doc_start + n_tokens - 1) // length
    piece_offsets = lengths_to_offsets(last_sequence - first_sequence + 1)
    doc_index = offsets_to_row_indices(piece_offsets)
    sequence_id = (
        first_sequence[doc_index] + np.arange(len(doc_index)) - piece_offsets[doc_index]
    )
    piece_start = np.maximum(doc_start[doc_index], sequence_id * length)
    piece_end = np.minimum(
        (doc_start + n_tokens)[doc_index], (sequence_id + 1) * length
    )
    ids = flat_bytes(batch["ids"])[0].view(dtype).astype("<u4")
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_index),
            "start": piece_start - doc_start[doc_index],
            "length": piece_end - piece_start,
            "doc_tokens": n_tokens[doc_index],
            "sequence_id": sequence_id,
            "offset": piece_start % length,
            "ids": binary_column(ids, lengths_to_offsets(piece_end - piece_start)).cast(
                pa.binary()
            ),
        }
    )
