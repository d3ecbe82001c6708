import numpy as np
import pytest

from tallyhouse.llm._arrays import hash64
from tallyhouse.llm._records import (
    FAN_OUT_CONFIG_KEY,
    PACKED_SCHEMA,
    RECORDS_PER_BUCKET,
    Buckets,
)
from tallyhouse.llm._tasks import map_slices
from tallyhouse.llm.passage_dedup import remove_repeated_passages
from tests.compare import assert_same_rows
from tests.conftest import new_session
from tests.llm import made_up, test_jaccard_join, test_passage_dedup


@pytest.mark.parametrize("text_bytes, shuffles", [(3e10, 1), (1e12, 2), (1e14, 2)])
def test_rows_stay_densely_packed_as_corpus_grows(spark, text_bytes, shuffles):
    buckets = Buckets.holding(spark, text_bytes / 6)
    record_ids = np.arange(RECORDS_PER_BUCKET)
    counts = buckets.pack(hash64(record_ids), record_ids)[1]
    assert (
        len(buckets.spans) == shuffles
        and counts.sum() == len(record_ids)
        and counts.mean() >= 32
    )


@pytest.mark.parametrize("fan_out", [4, 8, 50])
def test_routes_every_record_to_its_bucket(large_data_spark, fan_out):
    buckets = Buckets(50, fan_out)
    record_ids = np.arange(-600_000, 600_000)

    def pack_batches(batches):
        id_batches = (batch["id"].to_numpy() for batch in batches)
        return buckets.pack_all(
            (hash64(ids), ids, hash64(ids).view(np.int64)) for ids in id_batches
        )

    def aggregate_bucket(ids, hashes):
        return [[len(ids)], [ids.sum()], [(ids ^ hashes).sum()]]

    packed_df = map_slices(
        large_data_spark.range(-600_000, 600_000, numPartitions=2),
        PACKED_SCHEMA,
        pack_batches,
    )
    ids_by_bucket = (
        record_ids[hash64(record_ids) % 50 == bucket] for bucket in range(50)
    )
    expected = [
        tuple(
            int(value) for (value,) in aggregate_bucket(ids, hash64(ids).view(np.int64))
        )
        for ids in ids_by_bucket
    ]
    actual = buckets.map(
        packed_df, "n long, ids long, hashes long", aggregate_bucket
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_multi_stage_shuffle_preserves_results(spark):
    texts = [
        made_up.replace_random_words(made_up.random_text(seed % 5, 90), seed, seed % 4)
        for seed in range(40)
    ]
    rows = list(enumerate([None, "", *texts]))
    docs = made_up.documents(new_session(spark, {FAN_OUT_CONFIG_KEY: "3"}), rows)
    assert_same_rows(
        test_jaccard_join.collect_duplicate_groups(docs),
        test_jaccard_join.brute_force_groups(rows),
    )
    assert_same_rows(
        test_passage_dedup.outcome(remove_repeated_passages(docs)),
        test_passage_dedup.brute_force_dedup(rows),
    )


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError):
        Buckets(8, 1)
