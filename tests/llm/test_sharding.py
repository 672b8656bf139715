import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from ringplan.llm.queries import rendezvous_shards
from ringplan.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    hash_to_unit_interval,
    reference_xxhash64,
    with_clashing_columns,
)
from tests.support import (
    assert_rows_equal,
    data_dir,
    physical_plan,
    collect_rows,
    run_sql,
)

KEYS = 40_000


def shards(spark, *weight_lists) -> list[tuple]:
    return collect_rows(
        spark.range(KEYS).select(
            *(rendezvous_shard(col("id"), weights) for weights in weight_lists)
        )
    )


def assert_contiguous_slots(df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_assigns_each_key_to_highest_scoring_shard(spark):
    weights = [1, 0, 2.5, 5, 1]

    def compute_expected_shard(key: int) -> int:
        key_hash = reference_xxhash64(str(key).encode()).to_bytes(8, "little")
        scores = [
            weight
            / -math.log(hash_to_unit_interval(key_hash, shard.to_bytes(4, "little")))
            for shard, weight in enumerate(weights)
        ]
        return scores.index(max(scores))

    assert shards(spark, weights) == [
        (compute_expected_shard(key),) for key in range(KEYS)
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(shard for (shard,) in shards(spark, [1, 0, 2, 5]))
    assert [counts[shard] / KEYS for shard in range(4)] == pytest.approx(
        [1 / 8, 0, 2 / 8, 5 / 8], rel=0.04
    )


def test_rebalancing_moves_rows_only_to_or_from_changed_shard(spark):
    rows = shards(spark, [1] * 9, [1] * 10, [1, 1, 1, 0, 1, 1, 1, 1, 1], [2] + [1] * 8)
    destinations = [new for old, new, _, _ in rows if new != old]
    assert set(destinations) == {9} and len(destinations) / KEYS == pytest.approx(
        0.1, rel=0.05
    )
    assert all(
        (after_removal != old) == (old == 3) for old, _, after_removal, _ in rows
    )
    assert {
        after_reweight for old, _, _, after_reweight in rows if after_reweight != old
    } == {0}


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [1, float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(col("id"), weights)


def test_slots_are_independent_of_partitioning_and_range_bits(spark):
    df = spark.range(3000)
    baseline_df = assign_shards(df, "id", [1, 2, 3])
    assert_contiguous_slots(baseline_df)
    assert_rows_equal(
        assign_shards(df.repartition(5), "id", [1, 2, 3], range_bits=2),
        collect_rows(baseline_df),
    )
    assert not any(
        node in physical_plan(baseline_df)
        for node in ("Python", "Arrow", "SinglePartition")
    )


def test_handles_null_duplicate_and_hot_keys_with_clashing_columns():
    rows = [(None, "a"), (None, None), (1, ""), (1, ""), (2, "x" * 2_000_000)] + [
        (7, str(n)) for n in range(300)
    ]
    df = with_clashing_columns(make_documents(rows))
    sharded_df = assign_shards(df, "doc_id", [1] * 3, ["text"])
    assert_rows_equal(
        sharded_df.drop("shard", "slot"), collect_rows(df.drop("shard", "slot"))
    )
    assert sharded_df.select("doc_id", "shard").distinct().count() == 4
    assert_contiguous_slots(sharded_df)
    assert_rows_equal(assign_shards(make_documents([]), "doc_id", [1]), [])


def test_output_files_contain_contiguous_slots(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(250), "id", [1, 1]),
        str(tmp_path / "out"),
        rows_per_file=50,
    )
    slots_by_file = {
        path: pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    }
    assert sum(map(len, slots_by_file.values())) == 250
    for path, slots in slots_by_file.items():
        first_slot = 50 * int(path.parent.name.removeprefix("part="))
        assert slots == list(range(first_slot, first_slot + len(slots)))


def test_write_shards_preserves_edge_case_rows_and_handles_empty_input(spark, tmp_path):
    rows = [(None, None), (1, ""), (1, ""), (2, "x" * 2_000_000)]
    sharded_df = assign_shards(
        with_clashing_columns(make_documents(rows)).withColumn("part", lit("mine")),
        "doc_id",
        [1, 1],
    )
    write_shards(sharded_df, str(tmp_path / "odd"))
    written_df = spark.read.parquet(str(tmp_path / "odd"))
    assert "part_" in written_df.columns
    assert_rows_equal(
        written_df.select(*(f"`{name}`" for name in sharded_df.columns)),
        collect_rows(sharded_df),
    )
    write_shards(
        assign_shards(make_documents([]), "doc_id", [1]), str(tmp_path / "empty")
    )
    assert not list((tmp_path / "empty").glob("shard=*"))


def test_query_returns_shard_metadata_for_every_document(spark, tmp_path):
    texts = dict(
        collect_rows(run_sql(data_dir("sf0.01"), "SELECT doc_id, text FROM documents"))
    ) | {-1: None, -2: "é😀"}
    make_documents(texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = rendezvous_shards(spark, str(tmp_path))
    rows_by_id = collect_by_id(result_df)
    assert rows_by_id.keys() == texts.keys() and {
        row["shard"] for row in rows_by_id.values()
    } == set(range(40))
    for doc_id, row in rows_by_id.items():
        content = (texts[doc_id] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(content) + 16,
            zlib.crc32(content),
            "key",
        )
        assert row["grown_shard"] in (row["shard"], 40)
    assert_contiguous_slots(result_df)
