"""Pack documents into training sequences using shortest-pack-first histogram packing.

The plan is computed from the histogram of chunk lengths, whose size is bounded by the sequence
length (Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021). Each chunk is
then joined to the plan by its rank among chunks of the same length.
"""

import heapq
import zlib
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)

from candlelake.llm.frames import (
    Batches,
    select_id_and_text,
    split_batches_by_text_size,
)
from candlelake.llm.tokens import Tokenizer
from candlelake.operators.ranking import with_row_number
from candlelake.workspace import spilled

_CHUNK_NUMERIC_FIELDS = ("start", "length", "ids_crc32", "doc_tokens")


class Placement(NamedTuple):
    """Maps ``packs`` consecutively ranked chunks of one length to consecutive sequences, one each."""

    length: int
    first_rank: int
    packs: int
    first_sequence: int
    offset: int


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign chunks, longest first, to the least full packs (worst-fit decreasing).

    Packs with the same pattern of lengths share one heap entry with a count. Each length creates at
    most one pattern and splits at most one, so the plan size is bounded by ``capacity`` alone.
    """
    pattern_heap: list[tuple[int, int, int]] = []
    placements, n_sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            if pattern_heap and pattern_heap[0][0] + length <= capacity:
                used_tokens, first_sequence, n_packs = heapq.heappop(pattern_heap)
            else:
                used_tokens = 0
                first_sequence = n_sequences
                n_packs = -(-remaining // (capacity // length))
                n_sequences += n_packs
            n_placed = min(n_packs, remaining)
            placements.append(
                Placement(length, rank, n_placed, first_sequence, used_tokens)
            )
            heapq.heappush(
                pattern_heap, (used_tokens + length, first_sequence, n_placed)
            )
            if n_placed < n_packs:
                heapq.heappush(
                    pattern_heap,
                    (used_tokens, first_sequence + n_placed, n_packs - n_placed),
                )
            rank += n_placed
    return placements


def _chunk_documents(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document and split it into chunks of at most ``capacity`` tokens."""
    encode = tokenizer.encoder(documents.sparkSession)

    def tokenize_and_chunk(batches: Batches) -> Batches:
        for batch in split_batches_by_text_size(batches):
            chunks = []
            for row_index, text in enumerate(batch["text"].to_pylist()):
                token_ids = np.append(encode(text), np.uint32(end_id)).astype(
                    "<u4", copy=False
                )
                for start in range(0, len(token_ids), capacity):
                    chunk = token_ids[start : start + capacity].tobytes()
                    chunks.append(
                        (
                            row_index,
                            start,
                            len(chunk) // 4,
                            zlib.crc32(chunk),
                            len(token_ids),
                            chunk,
                        )
                    )
            row_indices, *columns = map(pa.array, zip(*chunks))
            names = ["doc_id", *_CHUNK_NUMERIC_FIELDS, "ids"]
            yield pa.record_batch([batch["doc_id"].take(row_indices), *columns], names)

    numeric_schema = ", ".join(f"{name} long" for name in _CHUNK_NUMERIC_FIELDS)
    return select_id_and_text(documents).mapInArrow(
        tokenize_and_chunk, f"doc_id long, {numeric_schema}, ids binary"
    )


def pack_documents(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """Assign every token of ``documents`` to a sequence of at most ``capacity`` tokens.

    Each document is tokenized and terminated with ``end_id``; it is split only if it exceeds
    ``capacity``. Returns one row per chunk with ``doc_id``, ``start`` (within the document),
    ``length``, ``ids_crc32`` (of the token ids as little-endian uint32), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (within the sequence). Texts are tokenized once and never shuffled.

    A null or empty text produces only ``end_id``. Every row is packed, including duplicates and
    rows with a null id. Chunks of equal length are ranked by id and start. Empty input gives empty
    output, and other columns are ignored.
    """
    spark = documents.sparkSession
    with spilled(
        spark, _chunk_documents(documents, tokenizer, capacity, end_id).drop("ids")
    ) as chunks:
        histogram = dict(chunks.groupBy("length").count().collect())
        ranked = with_row_number(
            chunks, [], ["length", "doc_id", "start", "ids_crc32", "doc_tokens"]
        )

    lengths = sorted(histogram)
    rank_offsets = dict(
        zip(lengths, np.cumsum([0, *map(histogram.get, lengths)]).tolist())
    )
    plan = [
        placement._replace(
            first_rank=rank_offsets[placement.length] + placement.first_rank + 1
        )
        for placement in plan_packs(histogram, capacity)
    ]
    columns = np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    placements = spark.createDataFrame(pa.table(list(columns), list(Placement._fields)))
    return (
        ranked.join(broadcast(placements), "length")
        .filter("position - first_rank BETWEEN 0 AND packs - 1")
        .selectExpr(
            "doc_id",
            *_CHUNK_NUMERIC_FIELDS,
            "first_sequence + position - first_rank AS sequence_id",
            "`offset`",
        )
    )


def packed_sequences(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Build padded training sequences from the assignments made by ``pack_documents``.

    Returns ``sequence_id``, the padded ``ids`` as little-endian uint32, and the ordered ``doc_ids``
    and ``lengths`` of the sequence's chunks, for building attention masks. Nulls, empty and long
    texts, duplicate rows and other columns are handled as in ``pack_documents``. Empty input gives
    empty output.
    """
    chunk_key_cols = ["doc_id", *_CHUNK_NUMERIC_FIELDS]
    assignments = pack_documents(documents, tokenizer, capacity, end_id)
    chunk_tokens = _chunk_documents(documents, tokenizer, capacity, end_id).distinct()
    chunk_tokens = chunk_tokens.select(struct(*chunk_key_cols).alias("piece"), "ids")
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        assignments.withColumn("piece", struct(*chunk_key_cols))
        .join(chunk_tokens, "piece")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            rpad(
                concatenated_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
