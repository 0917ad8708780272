"""Incremental load of arriving raw files into the typed tables.

Each kind is one file-sink query: deduplicate by broker position, drop
rejected rows, cast to the typed schema, append under arrival
``year=/month=/day=``. The output folders are separate from the batch loads'
tables, because a file-sink folder is read through its own metadata log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickline.operators import curated
from tickline.streaming.common import start_files

LOAD_INTERVAL = "10 minutes"


def start_curated_load(raw_quotes: DataFrame, raw_alerts: DataFrame, table_root: str,
                       checkpoint_root: str, interval: str | None = LOAD_INTERVAL
                       ) -> list[StreamingQuery]:
    """Start both table loads; ``interval=None`` loads what has arrived and stops."""
    quotes = curated.quote_rows(raw_quotes, F.localtimestamp())
    alerts = curated.alert_rows(raw_alerts, F.localtimestamp())
    return [
        start_files(quotes, curated.table_location(table_root, curated.QUOTE_TABLE),
                    f"{checkpoint_root}/{curated.QUOTE_TABLE}", interval, curated.PARTITION_COLUMNS),
        start_files(alerts, curated.table_location(table_root, curated.ALERT_TABLE),
                    f"{checkpoint_root}/{curated.ALERT_TABLE}", interval, curated.PARTITION_COLUMNS),
    ]
