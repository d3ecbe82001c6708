"""Stage economic indicator series."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import IngestionError
from tallyhouse.ingest.deliveries import IngestResult
from tallyhouse.schemas import INDICATOR_SERIES
from tallyhouse.sources import series_files
from tallyhouse.sources.lake import Lake

logger = logging.getLogger(__name__)


def stage_indicators(
    observations: DataFrame,
    lake: Lake,
    strict: bool = False,
    series: Sequence[str] = INDICATOR_SERIES,
) -> IngestResult:
    """Write each of ``series`` as CSV and read it back. With ``strict``, an empty series raises an error."""
    series_id = F.col("series_id")
    rows_read, *counts = observations.agg(
        F.count("*"), *(F.count_if(series_id == name) for name in series)
    ).first()
    missing_series = [
        name for name, count in zip(series, counts, strict=True) if count == 0
    ]
    for name in missing_series:
        message = f"The series {name} has no observations"
        if strict:
            raise IngestionError(message)
        logger.warning(message)
    staged_df = series_files.write_series(
        observations.filter(series_id.isin(*series)), lake
    )
    return IngestResult(staged_df, len(missing_series), rows_read, staged_df.count())
