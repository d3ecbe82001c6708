"""Account graph analysis: connected components, tracing of stolen funds and PageRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import graph
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import checkpoint, materialize
from tallyhouse.schemas import OUTFLOW_TYPES, TRANSFER


def find_transfer_components(payments: DataFrame) -> DataFrame:
    """Return each account in the transfer graph with its connected component's ID, size and fraud count."""
    edges = _build_transfer_edges(payments)
    fraud_sent = (
        edges.filter("fraud > 0")
        .groupBy(F.col("src").alias("node"))
        .agg(F.sum("fraud").alias("fraud"))
    )
    nodes = checkpoint(
        graph.connected_components(edges).join(fraud_sent, "node", "left")
    )
    components = nodes.groupBy("label").agg(
        F.min("node").alias("component"),
        F.count("*").alias("component_size"),
        F.coalesce(F.sum("fraud"), F.lit(0)).alias("fraud_transfers"),
    )
    return lookup(nodes, materialize(components), ["label"]).selectExpr(
        "node AS account", "component", "component_size", "fraud_transfers"
    )


def trace_fraudulent_transfers(payments: DataFrame) -> DataFrame:
    """Return accounts reachable from a fraudulent transfer, directly or through a time-ordered transfer chain."""
    edges = _build_transfer_edges(payments, F.col("step").alias("time"))
    seeds = edges.filter("fraud > 0").selectExpr("dst AS node", "time AS arrival")
    arrival_times = graph.earliest_arrivals(edges, seeds).renamed(node="src")
    return (
        lookup(edges, arrival_times, ["src"], "left")
        .withColumn("tainted", F.expr("if(arrival <= time, transfers, fraud)"))
        .filter("tainted > 0")
        .groupBy(F.col("dst").alias("account"))
        .agg(
            F.min("time").alias("first_step"),
            F.sum("tainted").alias("tainted_received"),
            F.bool_or(F.col("fraud") > 0).alias("is_direct"),
        )
    )


def compute_pagerank(
    payments: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Score accounts by amount-weighted PageRank over transfers and cash-outs. Scores sum to 1."""
    outflows = payments.filter(
        F.col("type_name").isin(*OUTFLOW_TYPES) & (F.col("amount") > 0)
    )
    edges = outflows.selectExpr(
        "name_orig AS src", "name_dest AS dst", "amount AS weight"
    )
    return graph.page_rank(edges, damping, tolerance).withColumnRenamed(
        "node", "account"
    )


def _build_transfer_edges(payments: DataFrame, *extra_group_cols: Column) -> DataFrame:
    return checkpoint(
        payments.filter(F.col("type_name") == TRANSFER)
        .groupBy(
            F.col("name_orig").alias("src"),
            F.col("name_dest").alias("dst"),
            *extra_group_cols
        )
        .agg(F.count("*").alias("transfers"), F.count_if("is_fraud").alias("fraud"))
    )
