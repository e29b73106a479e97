"""Identify the lots (delivery batches) of a feed that have not been applied yet."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.schema import BATCH_COLUMN, TableSpec

log = logging.getLogger(__name__)

# Maps each lot number to a digest of its rows.
Digests = Mapping[int, str]


def get_pending_lots(
    feed: DataFrame, spec: TableSpec, applied: Digests, next_lot: int
) -> tuple[DataFrame, Digests]:
    """Return the rows of the lots not yet in `applied`, and their digests in ascending lot order.

    A feed without a `lot` column is assigned `next_lot`, or skipped if it is identical to an applied lot.

    Raises:
        ValueError: an applied lot is resent with different rows, or a new lot is older than an applied one.
    """
    batched_feed = (
        feed
        if BATCH_COLUMN in feed.columns
        else feed.withColumn(BATCH_COLUMN, F.lit(next_lot))
    )
    incoming = _compute_digests(batched_feed, spec)
    if BATCH_COLUMN not in feed.columns and set(incoming.values()) & set(
        applied.values()
    ):
        log.warning("%s: these rows were applied before, and are skipped", spec.feed)
        incoming = {}
    if changed_lots := [
        lot for lot in incoming if applied.get(lot, incoming[lot]) != incoming[lot]
    ]:
        raise ValueError(
            f"lots {changed_lots} were applied with other rows; send the new ones as a new lot"
        )
    pending = {lot: digest for lot, digest in incoming.items() if lot not in applied}
    if pending and applied and min(pending) < max(applied):
        raise ValueError(
            f"lot {min(pending)} arrives after lot {max(applied)} was applied"
        )
    return batched_feed.filter(F.col(BATCH_COLUMN).isin(*pending)), pending


def _compute_digests(feed: DataFrame, spec: TableSpec) -> Digests:
    """Compute each lot's digest from its row count and sum of row hashes, independent of row order and file names."""
    columns = [
        name for name in (*spec.feed_columns, "malformed_line") if name in feed.columns
    ]
    hash_sum = F.sum(F.xxhash64(F.to_json(F.struct(columns))).cast("decimal(20, 0)"))
    return dict(
        sorted(
            feed.groupBy(BATCH_COLUMN)
            .agg(F.concat_ws(":", F.count("*"), hash_sum))
            .collect()
        )
    )
