"""Classify submission channels as automated or manual entry."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, when

AUTOMATED = "AUTO"
MANUAL = "Direct Entry"

# Raw channel values classified as automated, per record type.
AUTOMATED_TICKET_CHANNELS = ("AUTO",)
AUTOMATED_INVOICE_CHANNELS = ("B2B", "AUTO")
AUTOMATED_LOG_TICKET_CHANNELS = ("AUTO", "API")
AUTOMATED_LOG_INVOICE_CHANNELS = ("B2B", "AUTO", "API")


def classify_channel(raw_channel: Column, automated_channels: Sequence[str]) -> Column:
    """Map a raw channel to its report label. Nulls and values not in ``automated_channels`` are manual."""
    return when(raw_channel.isin(*automated_channels), AUTOMATED).otherwise(MANUAL)


def is_manual(channel: str) -> Column:
    """Return whether a stored channel is not automated; null if the channel is null."""
    return col(channel) != AUTOMATED
