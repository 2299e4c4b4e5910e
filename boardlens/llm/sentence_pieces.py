"""SentencePiece ids of whole documents, and their way back to text.

SentencePiece writes a space as the marker U+2581 and puts one before the text.
In a model whose pieces have markers only at their start, a text falls apart into
marked words that can be segmented alone; see ``chunks`` for the table of
distinct words and the joining by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from boardlens.llm.chunks import ChunkTable, worker_memory
from boardlens.sources.tables import table_path

MARKER = "▁"
MAX_WORDS = 300_000  # held by each worker; segmenting a word again is cheap


def piece_chunks(memory: dict, path: str) -> tuple:
    """The model and its table of marked words, loaded once in each worker.

    Raises ValueError for a model that could join pieces across a marker or that rewrites its input.
    """
    if path not in memory:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces = map(model.id_to_piece, range(model.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError(f"{path}: pieces cross word markers, so words cannot be segmented alone")
        if model.decode(model.encode(" Ａ  b ")) != " Ａ  b ":
            raise ValueError(f"{path}: the model normalises its input, so words cannot be segmented alone")
        words = re.compile(f"[ {MARKER}]*[^ {MARKER}]+|[ {MARKER}]+").findall
        # every word starts with a marker, which the model puts back before what it is given, unless that is nothing
        lone = [model.piece_to_id(MARKER)]

        def encode(chunks: list[str]) -> list[list[int]]:
            return [ids or lone for ids in model.encode([c[1:] for c in chunks], num_threads=1)]

        memory[path] = model, ChunkTable(lambda text: words(f" {text}") if text else [], encode, MAX_WORDS)
    return memory[path]


def with_column(df: DataFrame, name: str, kind: DataType, make: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """df with a last column that make gives for some hundred rows at a time, so that long texts need little memory."""
    rest = [c for c in df.columns if c != name]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([*map(part.column, rest), make(part)], names=[*rest, name])

    return df.mapInArrow(add, StructType([*(df.schema[c] for c in rest), StructField(name, kind)]))


def encode_pieces(df: DataFrame, model_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add each text's piece ids, without begin or end ids, as an array; a null or empty text has none.

    A column of the input named like ``ids`` is replaced.
    """
    memory = worker_memory(df.sparkSession)

    def encode(part: pa.RecordBatch) -> pa.Array:
        _, table = piece_chunks(memory.value, model_path)
        found = table.ids(part.column(text).to_pylist())
        ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return with_column(df, ids, ArrayType(IntegerType()), encode)


def decode_pieces(df: DataFrame, model_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that each array of piece ids stands for; a null array gives an empty text."""
    memory = worker_memory(df.sparkSession)

    def decode(part: pa.RecordBatch) -> pa.Array:
        model, _ = piece_chunks(memory.value, model_path)
        return pa.array([model.decode(x or []) for x in part.column(ids).to_pylist()], pa.string())

    return with_column(df, text, StringType(), decode)


def piece_digests(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document the number of piece ids, and digests of the ids and of the text decoded from them."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    both = decode_pieces(encode_pieces(docs, model_path).drop("text"), model_path)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
