"""Packing token ids into training sequences of equal length.

Each task packs the documents it reads, so nothing is shuffled.  A document gives
off full sequences; what is left of some dozens of documents is then shared out
over a fixed number of windows by Karmarkar and Karp's differencing: every
document starts as a partition of its own, and the two most unbalanced partitions
are merged again and again, the fullest windows of one onto the emptiest of the
other.  The sums end up almost equal.  What little exceeds a window's capacity is
cut off and put where there is room, so most documents stay whole.  If that would
be more than MOST_CUT of the ids, the group is packed anew into one window more.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from boardlens.llm.chunks import tokenizer_chunks, worker_memory
from boardlens.llm.words import in_pieces
from boardlens.sources.tables import table_path

GROUP_WINDOWS = 32
SLACK = 128  # ids left free in each group, so that almost equal sums fit
MOST_CUT = 0.05


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Share out items over windows with near-equal sums; gives the items' positions in each window."""
    heap = []
    for i, size in enumerate(sizes):
        heap.append((-size, i, np.array([size] + [0] * (windows - 1)), [[i]] + [[] for _ in range(windows - 1)]))
    heapq.heapify(heap)
    made = len(sizes)
    while len(heap) > 1:
        (_, _, sums, items), (_, _, others, other_items) = heapq.heappop(heap), heapq.heappop(heap)
        sums = sums + others[::-1]  # both are in falling order
        order = np.argsort(-sums, kind="stable")
        items = [items[i] + other_items[windows - 1 - i] for i in order]
        sums = sums[order] - sums[order[-1]]
        heapq.heappush(heap, (-int(sums[0]), made, sums, items))
        made += 1
    return heap[0][3] if heap else []


def cut_excess(window: list[tuple], capacity: int) -> list[tuple]:
    """Cut off the ends of a window's longest pieces until it fits, and return what was cut.

    A piece is (document, start, length).
    """
    excess = sum(length for _, _, length in window) - capacity
    cut = []
    while excess > 0:
        doc, start, length = longest = max(window, key=lambda piece: piece[2])
        window.remove(longest)
        kept = max(0, length - excess)
        if kept:
            window.append((doc, start, kept))
        cut.append((doc, start + kept, length - kept))
        excess -= length - kept
    return cut


def fill_room(windows: list[list[tuple]], pieces: list[tuple], capacity: int) -> None:
    """Put pieces where they fit whole and leave least room, or else in parts where there is most."""
    room = [capacity - sum(length for _, _, length in window) for window in windows]
    for doc, start, length in sorted(pieces, key=lambda piece: -piece[2]):
        while length:
            fitting = [i for i, free in enumerate(room) if free >= length]
            i = min(fitting, key=room.__getitem__) if fitting else room.index(max(room))
            put = min(length, room[i])
            windows[i].append((doc, start, put))
            start, length, room[i] = start + put, length - put, room[i] - put


def pack(documents: Iterator[tuple[object, int]], capacity: int) -> Iterator[list[tuple]]:
    """Windows of (document, start, length) pieces from pairs of a document and its number of ids.

    Every id lies in one piece.  Only the last group can leave a window partly empty for want of ids.
    """
    room = GROUP_WINDOWS * capacity - min(SLACK, capacity // 2)
    group: list[tuple] = []
    held = 0

    def windows() -> list[list[tuple]]:
        count = -(-held // capacity)
        while True:
            shared = [[group[i] for i in window] for window in difference([p[2] for p in group], count)]
            cut = [piece for window in shared for piece in cut_excess(window, capacity)]
            if sum(length for _, _, length in cut) <= MOST_CUT * held:
                fill_room(shared, cut, capacity)
                return [window for window in shared if window]
            count += 1

    for doc, length in documents:
        start = 0
        while length - start >= capacity:
            yield [(doc, start, capacity)]
            start += capacity
        while start < length:
            taken = min(length - start, room - held)
            group.append((doc, start, taken))
            start, held = start + taken, held + taken
            if held == room:
                yield from windows()
                group, held = [], 0
    if group:
        yield from windows()


def pack_documents(df: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole documents, end each with end_id and pack them into sequences of at most capacity ids.

    One row per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (its place in the sequence, without gaps) and ``ids`` (little-endian
    unsigned 32-bit integers).  A null or empty text consists of end_id alone.  Repeated rows are packed
    as often as they occur, and other columns are not kept.
    """
    memory = worker_memory(df.sparkSession)
    longs = ("start", "length", "doc_tokens", "sequence_id", "offset")
    # ids travel as strings, since pandas would turn whole numbers beside a null into floats, which cannot hold long ones
    schema = StructType([StructField("doc_id", StringType()),
                         *(StructField(name, LongType()) for name in longs), StructField("ids", BinaryType())])

    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = tokenizer_chunks(memory.value, tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()

        def documents():
            for batch in batches:
                for part in in_pieces(batch, 64):
                    for key, ids in zip(part["doc_id"], table.ids(part["text"])):
                        yield (key, ids + end), len(ids) // 4 + 1

        sequence = TaskContext.get().partitionId() << 33
        rows = []
        for window in pack(documents(), capacity):
            offset = 0
            for (key, ids), start, length in window:
                rows.append((key, start, length, len(ids) // 4, sequence, offset, ids[4 * start:4 * (start + length)]))
                offset += length
            sequence += 1
            if len(rows) >= 5000:
                yield pd.DataFrame(rows, columns=schema.names)
                rows = []
        yield pd.DataFrame(rows, columns=schema.names)

    return df.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        pack_partition, schema).withColumn("doc_id", F.col("doc_id").cast(df.schema[doc_id].dataType))


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the sequences, with a checksum of its ids."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack_documents(docs, tokenizer_path, end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
