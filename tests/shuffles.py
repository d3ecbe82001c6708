"""Helpers for collecting shuffle metrics from the executed plans of a job's writes."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

from tallyhouse.sources import lake


def collect_shuffle_metrics(df):
    """Execute ``df`` and return the column names and number of records written for each shuffle in its plan."""
    df.collect()
    metrics = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            metrics.append(
                (
                    list(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += [
                node.children().apply(index) for index in range(node.children().size())
            ]
    return metrics


@contextmanager
def shuffles_while_writing(table):
    """Yield a list that accumulates :func:`collect_shuffle_metrics` results for every write to ``table``."""
    metrics, original_write = [], lake._write_parquet

    def instrumented_write(df, path, partition_by):
        if f"{table}.parquet" in Path(path).parts:
            metrics.extend(collect_shuffle_metrics(df))
        return original_write(df, path, partition_by)

    with mock.patch.object(lake, "_write_parquet", instrumented_write):
        yield metrics
