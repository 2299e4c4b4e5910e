"""Token ids of a corpus as compressed files with access to single documents.

Format: a Parquet table of blocks.  A block holds the ids of some hundred
documents in ascending order of their ids, each compressed alone with one
zstandard dictionary that all files share, and an offset index into those
frames.  Short documents compress badly alone, as they hold no history to refer
to; the dictionary, trained on serialized id arrays, gives them one.  Each block
names the dictionary by its SHA-256, so a reader notices a wrong or missing one.
To read one document takes its block and one frame of it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from boardlens.llm.chunks import tokenizer_chunks, worker_memory
from boardlens.llm.steps import few_rows
from boardlens.session import scratch_path
from boardlens.sources.tables import table_path

BLOCK_DOCUMENTS = 256
BLOCKS = """part int, start_in_part long, n_tokens long, first_doc long, last_doc long, doc_ids array<long>,
            lengths array<int>, offsets array<int>, frames binary, id_bytes int, dictionary string"""


def train_dictionary(docs: DataFrame, tokenizer_path: str, id_bytes: int, sample_documents: int, size: int) -> bytes:
    """A dictionary from the ids of a bounded sample of documents; empty if they are too few to train one."""
    memory = worker_memory(docs.sparkSession)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = tokenizer_chunks(memory.value, tokenizer_path)
        samples = [narrow(ids, id_bytes) for batch in batches for ids in table.ids(batch["text"]) if ids]
        try:
            trained = zstandard.train_dictionary(size, samples).as_bytes()
        except (zstandard.ZstdError, ValueError):
            trained = b""
        yield pd.DataFrame({"trained": [trained]})

    sample = few_rows(docs.select("text").where("text is not null"), sample_documents)
    rows = sample.coalesce(1).mapInPandas(train, "trained binary").collect()
    return bytes(rows[0].trained) if rows else b""


def narrow(ids: bytes, id_bytes: int) -> bytes:
    """32-bit ids in as many bytes as the vocabulary needs."""
    return np.frombuffer(ids, "<u4").astype(f"<u{id_bytes}").tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, sample_documents: int = 1000,
                      dictionary_size: int = 64 * 1024) -> None:
    """Encode whole texts, end each with end_id and write their ids under path in ascending doc_id order.

    docs has a long ``doc_id`` and a ``text``; other columns are ignored.  A null or empty text is written
    as end_id alone.  A null doc_id comes first; rows with equal doc_id are all written, ordered by text.
    sample_documents bounds the documents that the compression dictionary is trained on; all are written.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    id_bytes = 2 if max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    trained = train_dictionary(docs, tokenizer_path, id_bytes, sample_documents, dictionary_size)
    name = hashlib.sha256(trained).hexdigest()
    memory = worker_memory(spark)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = tokenizer_chunks(memory.value, tokenizer_path)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        end = np.array([end_id], "<u4").tobytes()
        start = 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK_DOCUMENTS):
                block = batch.iloc[at:at + BLOCK_DOCUMENTS]
                ids = [x + end for x in table.ids(block["text"])]
                frames = [compressor.compress(narrow(x, id_bytes)) for x in ids]
                keys = [None if pd.isna(k) else int(k) for k in block["doc_id"]]
                n_tokens = sum(map(len, ids)) // 4
                known = [k for k in keys if k is not None]
                yield pd.DataFrame([{
                    "part": TaskContext.get().partitionId(), "start_in_part": start, "n_tokens": n_tokens,
                    "first_doc": min(known, default=None), "last_doc": max(known, default=None), "doc_ids": keys,
                    "lengths": [len(x) // 4 for x in ids], "offsets": np.cumsum([0, *map(len, frames)]).tolist(),
                    "frames": b"".join(frames), "id_bytes": id_bytes, "dictionary": name}])
                start += n_tokens

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # as strings, since pandas would turn whole numbers beside a null into floats, which cannot hold long ids
    ordered.select(F.col("doc_id").cast("string"), "text").mapInPandas(write, BLOCKS).write.parquet(f"{path}/blocks")
    spark.createDataFrame([(name, bytearray(trained))], "dictionary string, content binary").write.parquet(
        f"{path}/dictionary")


def read_token_files(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """The documents of a token file: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ids are little-endian unsigned 32-bit integers.  With doc_id, only blocks that can hold that document
    are read and only its frames are decompressed.
    """
    dictionaries = {r.dictionary: bytes(r.content) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    blocks = spark.read.parquet(f"{path}/blocks")
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each task that wrote
    before = totals.select("part", F.coalesce(
        F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    if doc_id is not None:
        blocks = blocks.where(F.lit(doc_id).between(F.col("first_doc"), F.col("last_doc")))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                content = dictionaries[b.dictionary]
                if hashlib.sha256(content).hexdigest() != b.dictionary:
                    raise ValueError(f"{path}: the dictionary's content does not have the digest {b.dictionary}")
                decompressor = zstandard.ZstdDecompressor(
                    dict_data=zstandard.ZstdCompressionDict(content) if content else None)
                starts = b.before + b.start_in_part + np.cumsum([0, *b.lengths[:-1]])
                keys = [None if pd.isna(k) else int(k) for k in b.doc_ids]
                wanted = [i for i, key in enumerate(keys) if doc_id is None or key == doc_id]
                yield pd.DataFrame({
                    "doc_id": pd.array([keys[i] for i in wanted], "Int64"), "start": starts[wanted],
                    "ids": [np.frombuffer(decompressor.decompress(b.frames[b.offsets[i]:b.offsets[i + 1]]),
                                          f"<u{b.id_bytes}").astype("<u4").tobytes() for i in wanted]})

    blocks = blocks.withColumn("doc_ids", F.col("doc_ids").cast("array<string>"))  # exact beside nulls, as when written
    return blocks.join(F.broadcast(before), "part").mapInPandas(read, "doc_id long, start long, ids binary")


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the documents' ids as token files and give, from the files, each document's place and checksum."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(table_path(tables_dir, "documents")), path, tokenizer_path, end_id=0)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
