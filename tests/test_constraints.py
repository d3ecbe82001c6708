import pytest

from tallyhouse.operators.constraints import ForeignKey, count_violations
from tests.shuffles import collect_shuffle_metrics

RULES = {("known",): ForeignKey("child", "key", "parent", "id", include_nulls=True)}


def test_keys_within_contiguous_parent_id_range_are_not_shuffled(spark):
    tables = {
        "parent": spark.range(1, 20_001),
        "child": spark.range(20_003).toDF("key"),
    }
    report = count_violations(tables, RULES, ["rule"])
    assert sum(num_records for _, num_records in collect_shuffle_metrics(report)) < 100
    assert report.first().violations == 3


@pytest.mark.parametrize(
    "ids", [[], [1, 1, 3], [-1, 0, 0, 1, None], [63, 64, 65], [-(2**63), 2**63 - 1]]
)
def test_duplicates_and_nulls_do_not_mask_gaps_in_parent_ids(spark, ids):
    def make_key_df(values, column):
        literals = ", ".join(
            "NULL" if value is None else f"'{value}'" for value in values
        )
        return spark.sql(
            f"SELECT explode(CAST(array({literals}) AS array<bigint>)) AS {column}"
        )

    keys = [None, -2, -1, 0, 1, 2, 2, 3, 62, 64, 66]
    report = count_violations(
        {"parent": make_key_df(ids, "id"), "child": make_key_df(keys, "key")},
        RULES,
        ["rule"],
    )
    assert report.first().violations == sum(
        key is None or key not in ids for key in keys
    )
