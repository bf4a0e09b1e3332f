"""Refresh pipeline: run the selected static, market and views stages and commit their tables atomically."""

import logging
import time
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from orderlake import catalog
from orderlake.plans import market, static, views
from orderlake.sources.files import Files
from orderlake.sources.warehouse import (
    MissingTableError,
    Snapshot,
    Transaction,
    Warehouse,
)

log = logging.getLogger(__name__)

StageCheck = Callable[[str, Snapshot], None]


@dataclass(frozen=True)
class Locations:
    """Input and output locations for a refresh.

    ``scripts`` maps the regions, systems and types tables to their script paths. ``orders`` is an optional
    table name or path for the views stage to summarise instead of the warehouse's orders table.
    """

    warehouse: str
    dumps: str | None = None
    scripts: Mapping[str, str] = field(default_factory=dict)
    orders: str | None = None


class RefreshError(RuntimeError):
    """Raised when a stage fails. Later stages are skipped and nothing is committed."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"the {stage} stage failed, so no table was changed: {cause}")
        self.stage = stage


STAGES: dict[str, Callable[[Transaction, Locations], None]] = {
    "static": lambda transaction, locations: static.load_scripts(
        transaction, locations.scripts
    ),
    "market": lambda transaction, locations: market.load_dumps(
        transaction, locations.dumps
    ),
    "views": lambda transaction, locations: views.build_summary(
        transaction, locations.orders
    ),
}


def select_stages(selectors: Iterable[str]) -> list[str]:
    """Return the selected stage names in execution order. ``help`` selects none and ``all`` selects every stage."""
    selectors = set(selectors)
    return (
        []
        if "help" in selectors
        else [stage for stage in STAGES if selectors & {stage, "all"}]
    )


def run(
    spark: SparkSession,
    selectors: Iterable[str],
    locations: Locations,
    check: StageCheck | None = None,
) -> list[str]:
    """Run the selected stages and return their names. Tables of unselected stages are not modified.

    Readers see the previous snapshot until every stage has succeeded, so a failed or interrupted refresh is
    safe to retry. ``check`` is called after each stage with the stage name and the uncommitted snapshot, and
    can abort the refresh by raising.
    """
    stages = select_stages(selectors)
    if not stages:
        return stages
    with Warehouse(spark, locations.warehouse).transaction() as transaction:
        _require_inputs(transaction, stages, locations)
        for stage in stages:
            start_time = time.monotonic()
            try:
                STAGES[stage](transaction, locations)
                if check:
                    check(stage, transaction)
            except Exception as error:
                raise RefreshError(stage, error) from error
            log.info("%s stage done in %.1f s", stage, time.monotonic() - start_time)
    return stages


def make_reject_limit_check(max_reject_ratio: float) -> StageCheck:
    """Return a check that aborts the refresh if the fraction of data lines rejected exceeds ``max_reject_ratio``."""

    def check(stage: str, snapshot: Snapshot) -> None:
        if stage == "market":
            rows_read, rows_rejected = (
                snapshot.read(catalog.DUMP_AUDIT)
                .groupBy()
                .sum("rows_read", "rows_rejected")
                .first()
            )
            if rows_rejected and rows_rejected > max_reject_ratio * rows_read:
                raise ValueError(f"{rows_rejected} of {rows_read} lines were rejected")

    return check


def _require_inputs(
    snapshot: Snapshot, stages: list[str], locations: Locations
) -> None:
    inputs = {}
    if "static" in stages:
        inputs |= {
            f"{table.name} script": locations.scripts.get(table.name)
            for table in catalog.STATIC_TABLES
        }
    if "market" in stages:
        inputs["dumps"] = locations.dumps
    missing = [
        f"{name} ({path or 'no path given'})"
        for name, path in inputs.items()
        if not (path and Files(snapshot.spark, path).exists(path))
    ]
    if missing:
        raise FileNotFoundError(f"missing input: {', '.join(missing)}")
    has_orders = (
        locations.orders or "market" in stages or snapshot.exists(catalog.ORDERS)
    )
    if "views" in stages and not has_orders:
        raise MissingTableError(
            f"views needs an orders table in {locations.warehouse}: run market first"
        )
