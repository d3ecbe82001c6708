"""Registry of the payment files seen so far, used to assign payment ids that are never reused.

A file is identified by its path relative to the delivery directory and its checksum, so its identity does not
depend on where it is delivered. New files are numbered sequentially, in name order within each delivery. A
payment id is the file number followed by ``RECORD_BITS`` bits for the record number, so ids increase in arrival order.

A warehouse keeps a second registry for complaint files, used only to avoid parsing a file twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import IngestionError
from tallyhouse.operators.materialize import SizedFrame
from tallyhouse.operators.ordering import number_sized_frame
from tallyhouse.schemas import FILE_REGISTER
from tallyhouse.sources.lake import Lake

REGISTRY_TABLE = "payment_file_register"
RECORD_BITS = 36


@dataclass(frozen=True)
class FileRegistry:
    """A registry of file ``entries``. ``last_payment_id`` keeps new ids above any that did not come from a file."""

    entries: DataFrame
    last_payment_id: int = 0

    @cached_property
    def last_numbers(self) -> tuple[int, int]:
        """The highest ``file_no`` and ``delivery_no`` in use."""
        last_file_no, last_delivery_no = self.entries.selectExpr(
            "max(file_no)", "max(delivery_no)"
        ).first()
        return (
            max(last_file_no or 0, self.last_payment_id >> RECORD_BITS),
            last_delivery_no or 0,
        )

    def match(self, files_df: DataFrame) -> DataFrame:
        """Look up each file by ``file_name`` and ``checksum``, adding its registered numbers and an ``is_new`` flag.

        ``is_changed`` flags new files whose name is already registered with a different checksum.
        """
        names_df = self.entries.select(
            "file_name", F.lit(True).alias("is_changed")
        ).distinct()
        matched_df = files_df.join(
            self.entries, ["file_name", "checksum"], "left"
        ).join(names_df, "file_name", "left")
        return matched_df.withColumns(
            {
                "is_new": F.isnull("file_no"),
                "is_changed": F.expr("file_no IS NULL AND is_changed IS NOT NULL"),
            }
        )

    def number(self, matched_files: SizedFrame, order: str = "file_name") -> SizedFrame:
        """Assign new files the next ``delivery_no`` and consecutive ``file_no`` values, sorted by ``order``.

        This only needs :attr:`last_numbers` from the registry.
        """
        last_file_no, last_delivery_no = self.last_numbers
        if matched_files.rows and last_file_no + matched_files.rows >= 2 ** (
            63 - RECORD_BITS
        ):
            raise IngestionError("No payment ids are left for further files")
        new_df = (
            matched_files.frame.filter("is_new")
            .drop("file_no")
            .withColumn("delivery_no", F.lit(last_delivery_no + 1))
        )
        numbered_files = number_sized_frame(
            matched_files.derive(new_df), [order], "file_no", after=last_file_no
        )
        return matched_files.derive(
            matched_files.frame.filter("NOT is_new").unionByName(numbered_files.frame)
        )


def read_registry(lake: Lake, before_batch: int | None = None) -> DataFrame:
    """Read the registry entries in ``lake``, stored as one batch per ingestion run. The result may be empty."""
    return lake.read_all_batches(REGISTRY_TABLE, FILE_REGISTER, before_batch)


def get_new_entries(numbered_files: SizedFrame) -> DataFrame:
    """Return the new registry entries from the output of :meth:`FileRegistry.number`."""
    return numbered_files.frame.filter("is_new").select(*FILE_REGISTER.names)


def number_files_by_name(files: SizedFrame) -> SizedFrame:
    """Return ``file_name`` and ``is_new`` with a ``file_no`` assigned in name order, ignoring the registry."""
    return number_sized_frame(
        files.derive(files.frame.select("file_name", "is_new")),
        ["file_name"],
        "file_no",
    )


def payment_id() -> Column:
    """Encode ``file_no`` and ``record_no`` as a payment id."""
    return F.shiftleft("file_no", RECORD_BITS) + F.col("record_no")


def decode_payment_id() -> dict[str, Column]:
    """Decode a payment id into ``file_no`` and ``record_no``; the inverse of :func:`payment_id`."""
    return {
        "file_no": F.shiftright("payment_id", RECORD_BITS),
        "record_no": F.col("payment_id") % 2**RECORD_BITS,
    }
