"""Factory functions that connect each streaming job to its input feeds.

Each function takes the static table directory, the job's store directory, and ``feed``, which
opens a named input table as a stream. It returns the job and its input stream.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epiloom.plans.inputs import Inputs
from epiloom.streaming.cases import (
    FeedMonitor,
    LivePanel,
    LiveTotals,
    TransmissionEpisodes,
)
from epiloom.streaming.files import LandedFiles
from epiloom.streaming.runner import StreamJob
from epiloom.streaming.trips import DistinctTrips, ImportPressure, SlidingInflow

FeedReader = Callable[[str], DataFrame]
JobWithStream = tuple[StreamJob, DataFrame]


def live_panel(
    spark: SparkSession, data_dir: str, store_dir: str, feed: FeedReader
) -> JobWithStream:
    """Update the province panel as case reports arrive."""
    inputs = Inputs.read(spark, data_dir)
    return LivePanel(store_dir, inputs.codes, inputs.areas), feed("daily_cases")


def revised_totals(
    spark: SparkSession, data_dir: str, store_dir: str, feed: FeedReader
) -> JobWithStream:
    """Maintain weekly totals per province as revisions update or retract counts."""
    inputs = Inputs.read(spark, data_dir)
    return LiveTotals(store_dir, inputs.codes, inputs.table("daily_cases")), feed(
        "case_revisions"
    )


def transmission_episodes(
    spark: SparkSession, data_dir: str, store_dir: str, feed: FeedReader
) -> JobWithStream:
    """Sessionize incoming positive reports into episodes of continuous transmission."""
    return TransmissionEpisodes(store_dir, Inputs.read(spark, data_dir).codes), feed(
        "daily_cases"
    )


def silent_provinces(
    spark: SparkSession, data_dir: str, store_dir: str, feed: FeedReader
) -> JobWithStream:
    """Flag the provinces that have stopped reporting."""
    inputs = Inputs.read(spark, data_dir)
    return FeedMonitor(store_dir, inputs.codes, inputs.provinces), feed("daily_cases")


def distinct_trips(
    spark: SparkSession, data_dir: str, store_dir: str, feed: FeedReader
) -> JobWithStream:
    """Deduplicate incoming trips and append each exactly once."""
    return DistinctTrips(spark, store_dir), feed("province_flux")


def sliding_inflow(
    spark: SparkSession, data_dir: str, store_dir: str, feed: FeedReader
) -> JobWithStream:
    """Aggregate inbound travel per destination over 14-day windows with a 7-day slide."""
    return SlidingInflow(spark, store_dir), feed("province_flux")


def import_pressure(
    spark: SparkSession, data_dir: str, store_dir: str, feed: FeedReader
) -> JobWithStream:
    """Estimate the daily number of newly diagnosed cases imported into each destination."""
    inputs = Inputs.read(spark, data_dir)
    job = ImportPressure(store_dir, inputs.codes, inputs.areas)
    return job, job.combine(feed("province_flux"), feed("daily_cases"))


def landed_files(
    spark: SparkSession, data_dir: str, store_dir: str, feed: FeedReader
) -> JobWithStream:
    """Route each delivered file to its target table and keep an audit log of loads."""
    return LandedFiles(spark, store_dir), feed("landed_lines")


STREAMS = {
    factory.__name__: factory
    for factory in (
        live_panel,
        revised_totals,
        transmission_episodes,
        silent_provinces,
        distinct_trips,
        sliding_inflow,
        import_pressure,
        landed_files,
    )
}
