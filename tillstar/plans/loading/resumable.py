"""A load that can be interrupted at any point and resumed without losing or duplicating rows.

Lots are processed in steps. Each step first checkpoints its validation results under
`progress/<feed>/<run>`. Every later stage (quarantine, merge, archive) is atomic and its completion
can be detected, so a restart runs only the remaining stages, using the same validation results.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.screening import filter_valid, validate_feed
from tillstar.plans.loading.lots import Digests, get_pending_lots
from tillstar.schema import BATCH_COLUMN, TableSpec
from tillstar.sources.audit import new_run_id
from tillstar.sources.csv_feeds import Source, read_feed
from tillstar.sources.files import Location
from tillstar.sources.scratch import scratch_step, step_folder, working_in
from tillstar.sources.warehouse import Warehouse

CHECKED = "checked"
QUARANTINED = "quarantined"
MERGED = "merged"
ARCHIVED = "archived"
FINISHED = "finished"


class Progress(NamedTuple):
    lots: list[int]
    reached: str


class ResumableLoad:
    """Loads a feed `lots_per_step` lots at a time. All progress is tracked in storage.

    Larger steps rewrite the table less often; smaller ones lose less work when interrupted.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec, lots_per_step: int = 1):
        self.warehouse = warehouse
        self.spec = spec
        self.lots_per_step = lots_per_step
        self.folder = warehouse.root / "progress" / spec.feed

    def finished_lots(self) -> list[int]:
        return list(self._finished())

    def run(self, feed: Source) -> list[Progress]:
        """Finish any interrupted step, then load the pending lots; see `get_pending_lots`."""
        return list(self.steps(feed))

    def steps(self, feed: Source) -> Iterator[Progress]:
        """Like `run`, but yield progress as each stage completes. The caller may stop after any stage."""
        with step_folder(self.warehouse.spark) as scratch_dir:
            with working_in(scratch_dir):
                feed_df = read_feed(self.warehouse.spark, feed, self.spec)
            for run_id in self.folder.names():
                if not self._is_finished(run_id):
                    yield from self._complete(run_id)
            feed_df, pending = get_pending_lots(
                feed_df,
                self.spec,
                self._finished(),
                self.warehouse.audit(self.spec).next_lot(),
            )
            for lots in batched(pending, self.lots_per_step):
                run_id = self._begin(
                    feed_df.filter(F.col(BATCH_COLUMN).isin(*lots)),
                    {lot: pending[lot] for lot in lots},
                )
                yield Progress(list(lots), CHECKED)
                yield from self._complete(run_id)

    def _begin(self, feed_df: DataFrame, digests: Digests) -> str:
        def write_checkpoint(staging_dir: Location) -> None:
            with scratch_step(self.warehouse.spark):
                validate_feed(
                    feed_df, self.spec, self.warehouse.known_keys(self.spec)
                ).write.parquet((staging_dir / "verdicts").uri)
            (staging_dir / "lots.json").write_text(json.dumps(list(digests.items())))

        run_id = new_run_id()
        (self.folder / run_id).create(write_checkpoint)
        return run_id

    def _complete(self, run_id: str) -> Iterator[Progress]:
        table = self.warehouse.table(self.spec)
        audit = self.warehouse.audit(self.spec)
        lots = list(self._lots(run_id))
        validated = self.warehouse.spark.read.parquet(
            (self.folder / run_id / "verdicts").uri
        )
        if not audit.rejected(run_id).exists() and audit.quarantine(run_id, validated):
            yield Progress(lots, QUARANTINED)
        if table.marks.get("resumable_run") != run_id:
            table.upsert(
                filter_valid(validated),
                latest_by=BATCH_COLUMN,
                marks={"resumable_run": run_id},
            )
            yield Progress(lots, MERGED)
        if not audit.processed(run_id).exists():
            audit.archive(run_id, filter_valid(validated), lots)
            yield Progress(lots, ARCHIVED)
        (self.folder / run_id / FINISHED).write_text("")
        yield Progress(lots, FINISHED)

    def _lots(self, run_id: str) -> Digests:
        return dict(json.loads((self.folder / run_id / "lots.json").read_text()))

    def _finished(self) -> Digests:
        finished_runs = filter(self._is_finished, self.folder.names())
        return {
            lot: digest
            for run_id in finished_runs
            for lot, digest in self._lots(run_id).items()
        }

    def _is_finished(self, run_id: str) -> bool:
        return (self.folder / run_id / FINISHED).exists()
