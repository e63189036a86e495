"""Write a batch with failover across an ordered set of sinks."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from scourline.errors import DeliveryFailed

logger = logging.getLogger(__name__)

Sink = Callable[[DataFrame], None]


def write_with_fallback(batch_df: DataFrame, sinks: Mapping[str, Sink]) -> str:
    """Try writing the batch to each sink in order and return the name of the first that succeeds.

    Adds the columns ``attempt`` and ``fallback_error``, the latter holding the previous sink's error.
    Each sink must write the batch atomically, as Spark's file writers do.
    """
    last_error = None
    for attempt, (name, sink) in enumerate(sinks.items(), start=1):
        metadata_columns = {
            "attempt": lit(attempt),
            "fallback_error": lit(last_error).cast("string"),
        }
        try:
            sink(batch_df.withColumns(metadata_columns))
        except (Py4JJavaError, PySparkException, OSError) as error:
            last_error = f"{name}: {_summarize_error(error)}"
            logger.warning("Write failed, %s", last_error)
        else:
            return name
    raise DeliveryFailed(f"Every destination failed; the last was {last_error}")


def _summarize_error(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__
