"""Shards are even by weight, and what moves stays where weights change."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from boardlens.llm.sharding import Shard, assign_shards, even_tree, place, sharded_documents, write_shards


def test_new_region_takes_rows_only_into_itself(spark):
    both = spark.range(24000).select(place(F.col("id"), even_tree(24))["shard"].alias("old"),
                                     place(F.col("id"), even_tree(25))["shard"].alias("new")).collect()
    sizes = Counter(r.old for r in both)
    assert set(sizes) == set(range(24)) and 850 < min(sizes.values()) and max(sizes.values()) < 1150
    moved = [r.new for r in both if r.old != r.new]
    assert set(moved) == {24} and 800 < len(moved) < 1120


def test_a_changed_weight_moves_rows_only_there(spark):
    tree = [Shard(i // 4, i // 2, i, weight=1 + i % 2) for i in range(8)]
    heavier = [*tree[:7], tree[7]._replace(weight=6.0)]
    both = spark.range(20000).select(place(F.col("id"), tree).alias("old"), place(F.col("id"), heavier).alias("new"))
    sizes = Counter()
    for r in both.collect():
        sizes[r.old.shard] += 1
        assert r.new.region == r.old.region or r.new.region == 1  # the region that grew
        assert r.new.rack == r.old.rack or r.new.rack == 3 or r.new.region != r.old.region
    assert all(abs(n - 20000 * (1 + i % 2) / 12) < 250 for i, n in sizes.items()) and len(sizes) == 8
    unused = [Shard(0, 0, 0), Shard(0, 0, 1, weight=0), Shard(1, 1, 2, weight=0)]
    assert {r[0] for r in spark.range(50).select(place(F.col("id"), unused)["shard"]).collect()} == {0}


def test_slots_and_files(spark, tmp_path):
    ids = [*range(300), None, None, *[7] * 200]  # ids that are missing or repeated
    docs = spark.createDataFrame([(i, "text", "old") for i in ids], "doc_id long, position string, shard string")
    got = assign_shards(docs, "doc_id", even_tree(5)).collect()
    assert Counter(r.doc_id for r in got) == Counter(ids)
    for shard in range(5):
        part = sorted((r.slot, -1 if r.doc_id is None else r.doc_id) for r in got if r.shard == shard)
        assert [slot for slot, _ in part] == list(range(len(part)))
        assert [i for _, i in part] == sorted(i for _, i in part)
    write_shards(docs, str(tmp_path / "shards"), "doc_id", even_tree(5))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((r.doc_id, r.shard) for r in written) == Counter((r.doc_id, r.shard) for r in got)
    assert assign_shards(docs.limit(0), "doc_id", even_tree(5)).count() == 0


def test_document_columns(spark, tmp_path):
    spark.createDataFrame([(1, "né"), (2, None), (3, "")], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.size, r.text_crc32, r.law) for r in sharded_documents(spark, str(tmp_path)).collect()}
    assert got == {1: (11, zlib.crc32("né".encode()), "key"), 2: (8, 0, "key"), 3: (8, 0, "key")}
