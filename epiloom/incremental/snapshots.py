"""Incrementally maintain a table of the latest snapshot for each municipality."""

from pyspark.sql import DataFrame

from epiloom.operators.municipal import (
    parse_snapshot_dates,
    get_latest_snapshots,
    get_rejected_snapshots,
    snapshot_version,
)
from epiloom.sources.store import Store, Table, filter_newer_rows
from epiloom.sources.tables import SCHEMAS

LATEST = Table(
    "latest",
    "codigo string, municipality string, date date, activos bigint, curados bigint, casos bigint, "
    "fallecidos bigint, population bigint, incidence_100k double",
    key=["codigo"],
)
REJECTED_ROWS = Table(
    "rejected_rows", f"{SCHEMAS['municipal_cases']}, reason string", distinct=True
)


class LatestSnapshots:
    """Maintain the latest row per municipality. Merges are idempotent and independent of load order."""

    def __init__(self, path: str, municipalities: DataFrame):
        self.store = Store(municipalities.sparkSession, path)
        self._municipalities = municipalities

    def read(self) -> DataFrame:
        """Return the latest snapshot for each municipality."""
        return self.store.read(LATEST)

    def merge(self, snapshots: DataFrame) -> None:
        """Upsert snapshots that are newer than the stored ones."""
        incoming = get_latest_snapshots(
            parse_snapshot_dates(snapshots), self._municipalities
        )
        self.store.commit(
            {
                LATEST: filter_newer_rows(
                    incoming, self.read(), LATEST.key, snapshot_version()
                ),
                REJECTED_ROWS: get_rejected_snapshots(snapshots, self._municipalities),
            }
        )
