"""Streaming jobs. Each stores its tables and checkpoint in ``out_dir`` and resumes from there on restart.

Each job returns its table as of the time the stream stops. The result matches the batch job's for the same input,
regardless of how the input was split into files or the order in which they arrived.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epizone.columns import REPORT_KEY, ZONE_DATE_KEY
from epizone.concurrency import run_concurrently
from epizone.models.classifiers import OnsetModels
from epizone.operators import briefings
from epizone.operators.features import join_context
from epizone.operators.gazetteer import Gazetteer
from epizone.operators.shaping import join_array_columns
from epizone.plans import onset, travel
from epizone.plans.inputs import read_known_zones
from epizone.settings import DEFAULT_SETTINGS, Settings
from epizone.sources.folders import materialise
from epizone.sources.growing_tables import DerivedTable
from epizone.sources.outputs import OutputWriter
from epizone.streaming import views
from epizone.streaming.inbox import Inbox
from epizone.streaming.report_store import ReportStore


def stream_reports(
    data_dir: str,
    outputs: OutputWriter,
    inbox: Inbox,
    view_defs: Sequence[views.View] = (),
) -> ReportStore:
    """Upsert incoming report lines into the store and incrementally refresh the given views."""
    # Each set of views has its own directory, so jobs can share ``out_dir`` and a new view starts from the first file.
    writer = OutputWriter(
        outputs.spark,
        outputs.path(
            "_".join(["stream_reports", *sorted(view.name for view in view_defs)])
        ),
    )
    store = ReportStore(writer, view_defs, inbox.store_buckets)
    inbox.drain(
        writer.spark, data_dir, "sitrep_lines", writer.path("progress"), store.take_in
    )
    return store


def _stream_view(
    data_dir: str, outputs: OutputWriter, inbox: Inbox, view: views.View
) -> DataFrame:
    return stream_reports(data_dir, outputs, inbox, [view]).table_of(view).read()


def _build_risk_view(
    data_dir: str, outputs: OutputWriter, settings: Settings, model_dir: str | None
) -> views.View:
    spark = outputs.spark
    zone_features = materialise(onset.read_zone_features(spark, data_dir, settings))
    model_path = model_dir or outputs.path(onset.MODEL_FOLDER)
    if model_dir is None and not OnsetModels.is_saved(spark, model_path):
        history = onset.read_case_history(spark, data_dir)
        onset.fit_on_history(history, zone_features, settings, ["forest"]).save(
            spark, model_path
        )
    return views.risk_view(
        OnsetModels.load(spark, model_path, ["forest"]), zone_features
    )


def stream_report_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: Inbox = Inbox(),
) -> DataFrame:
    """Upsert incoming files into the cleaned report table, handling late-arriving and revised records."""
    store = stream_reports(data_dir, OutputWriter(spark, out_dir), inbox)
    return store.standing().select(*REPORT_KEY, "value", "received_at")


def stream_growth_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: Inbox = Inbox(),
) -> DataFrame:
    """Refresh each zone's growth ratios as new and revised reports arrive."""
    return _stream_view(
        data_dir, OutputWriter(spark, out_dir), inbox, views.growth_view()
    )


def stream_proximity_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: Inbox = Inbox(),
) -> DataFrame:
    """Refresh the travel time in minutes to the nearest other active zone. Road data is read once, at startup."""
    outputs = OutputWriter(spark, out_dir)
    return _stream_view(
        data_dir,
        outputs,
        inbox,
        views.proximity_view(travel.read_roads(spark, data_dir, outputs)),
    )


def stream_epidemic_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: Inbox = Inbox(),
) -> DataFrame:
    """Refresh the daily case totals. A revision replaces the previous value, so it is never double-counted."""
    return _stream_view(
        data_dir, OutputWriter(spark, out_dir), inbox, views.curve_view()
    )


def stream_risk_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: Inbox = Inbox(),
    settings: Settings = DEFAULT_SETTINGS,
    model_dir: str | None = None,
) -> DataFrame:
    """Ingest new reports, recompute features for the affected zones, and update each zone's predicted risk.

    The random forest is loaded from ``model_dir``. If that is not set, the first run trains the model on the tables
    in ``data_dir`` and saves it to the output directory. The stream never retrains it.
    """
    outputs = OutputWriter(spark, out_dir)
    return _stream_view(
        data_dir,
        outputs,
        inbox,
        _build_risk_view(data_dir, outputs, settings, model_dir),
    )


def stream_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: Inbox = Inbox(),
    settings: Settings = DEFAULT_SETTINGS,
    model_dir: str | None = None,
) -> DataFrame:
    """Refresh the risk, growth, proximity and epidemic curve views from a single stream that reads each file once.

    Returns each zone's risk, with its growth ratio and proximity on the date of its latest confirmed count.
    """
    outputs = OutputWriter(spark, out_dir)
    zone_views = [
        _build_risk_view(data_dir, outputs, settings, model_dir),
        views.growth_view(),
        views.proximity_view(travel.read_roads(spark, data_dir, outputs)),
    ]
    store = stream_reports(data_dir, outputs, inbox, [*zone_views, views.curve_view()])
    risk_table, *daily_tables = map(store.table_of, zone_views)
    risk_df = risk_table.read()

    def filter_to_risk_dates(table: DerivedTable) -> DataFrame:
        # Materialise each daily table separately so tasks are sized for it, not for the much smaller risk table.
        return materialise(
            table.read(lambda df: df.join(risk_df, list(ZONE_DATE_KEY), "left_semi"))
        )

    return join_context(
        risk_df,
        *run_concurrently(
            spark, *(partial(filter_to_risk_dates, table) for table in daily_tables)
        )
    )


def stream_briefings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: Inbox = Inbox(),
) -> DataFrame:
    """Build a briefing for each incoming bulletin. The known zones are read once, at startup."""
    outputs = OutputWriter(spark, out_dir)
    gazetteer = Gazetteer(read_known_zones(spark, data_dir))
    table_path = outputs.path("stream_briefings/briefings")
    briefing_table = DerivedTable(
        spark, table_path, briefings.BRIEFING_SCHEMA, ["source"], inbox.layout("source")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        briefing_table.put(
            briefings.build_briefings(briefings.select_bulletins(batch_df), gazetteer)
        )

    inbox.drain(
        spark,
        data_dir,
        "bulletins",
        outputs.path("stream_briefings/progress"),
        process_batch,
    )
    return join_array_columns(briefing_table.read())
