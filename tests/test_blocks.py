"""Tests for replicating keys to the blocks that reference them. All rows are synthetic."""

from unittest import mock

import pytest

from tallyhouse.operators import blocks
from tallyhouse.operators.materialize import SizedFrame
from tallyhouse.warehouse import load
from tests import test_large_loads
from tests.test_large_loads import ROWS, assert_holds_first_payments, payments

lake = test_large_loads.lake


@pytest.mark.parametrize("count", [1, 64, 65, 512, 513])
def test_keys_are_replicated_once_to_referencing_blocks_only(spark, count):
    key_references = spark.range(2 * count, numPartitions=2).selectExpr(
        f"int(id % {count}) AS {blocks.BLOCK_COL}",
        f"explode(array(-1, id % {count} % 63)) AS key",
    )
    keys = SizedFrame(
        key_references.groupBy("key").agg(blocks.collect_block_set(count)),
        rows=64,
        size=4096,
    )
    replicated = blocks.replicate_to_blocks(keys, count).frame
    assert replicated.columns == ["key", blocks.BLOCK_COL]
    assert sorted(replicated.collect()) == sorted(
        (key, block) for block in range(count) for key in (-1, block % 63)
    )


def test_load_aggregates_accounts_without_sorting(lake, capsys):
    with mock.patch.object(load, "store", wraps=load.store) as store_spy:
        loaded = load.load(lake, payments(lake.spark, 0))
    store_spy.call_args.args[0].explain()
    plan = capsys.readouterr().out
    # ObjectHashAggregate falls back to sort-based aggregation after 128 keys.
    assert (
        "HashAggregate" in plan
        and "ObjectHashAggregate" not in plan
        and "Sort" not in plan
    )
    assert_holds_first_payments(loaded, ROWS)
