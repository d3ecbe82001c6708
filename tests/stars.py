"""A synthetic star schema for tests."""

from tallyhouse.warehouse.star import Star

NUM_FACTS = 6400
NUM_ACCOUNTS = 50


def make_star_schema(spark, transaction_id="id + 1"):
    facts = spark.range(NUM_FACTS, numPartitions=2).selectExpr(
        *(
            f"{transaction_id} AS transaction_id",
            "1 AS step",
            "1 AS transaction_type_id",
            "double(id) AS amount",
        ),
        *(
            f"id % {NUM_ACCOUNTS} AS sender_account_id",
            "id % 7 AS receiver_account_id",
            "false AS is_fraud",
        ),
    )
    types = spark.sql("SELECT 1 AS id, 'TRANSFER' AS type_name")
    steps = spark.sql("SELECT 1 AS step")
    return Star(
        facts,
        types,
        spark.range(NUM_ACCOUNTS, numPartitions=1).selectExpr(
            "id", "'C' || id AS name"
        ),
        steps,
    )
