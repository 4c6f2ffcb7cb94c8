"""Layer refresh: staging, core and mart tables rebuilt from the stored layer before.

``refresh_all_layers`` rebuilds every model in dependency order, each
replacing its previous version in full, and stops at the first failing model.
``refresh_fact_for_month`` brings the staged and fact tables up to date after
one month was reloaded, rewriting only the pickup-date partitions that the
reload touched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripcraft.config import DEFAULT_CONFIG, PipelineConfig
from tripcraft.operators import cleaning, dimensions, fact, marts
from tripcraft.plans.ingestion import RAW_ZONES, raw_table, reloaded_dates, run_ingestion
from tripcraft.plans.models import TripModels
from tripcraft.plans.warehouse import COMPILED_SETTINGS, CORE, MART, RAW, STAGING, STATE, Warehouse
from tripcraft.session import settings

LAYERS = ("staging", "core", "mart")
# Small partitions of a cached table are merged as those of any other, so that sums over it start from fewer groups.
CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true", **COMPILED_SETTINGS}
BUILT_FROM = "built_from"

# Layer of each stored model; the staged zones are a view over the raw ones.
STORED_MODELS = {
    "stg_trips": STAGING,
    "dim_zone": CORE,
    "dim_date": CORE,
    "fact_trips": CORE,
    "mart_hourly_demand": MART,
    "mart_revenue_efficiency": MART,
    "mart_route_analysis": MART,
    "mart_zone_kpis": MART,
}
ZONE_VIEW = "stg_zones"


class ModelBuildError(RuntimeError):
    """A model failed to build; later models were not built."""

    def __init__(self, model: str, cause: Exception):
        super().__init__(f"model {model} failed: {cause}")
        self.model = model


def _store(warehouse: Warehouse, layer: str, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> int:
    seen = Observation(f"rows_{name}")
    # Trips come from a table that is stored by pickup date already.
    warehouse.write(df.observe(seen, F.count(F.lit(1)).alias("rows")), layer, name, partition_by=partition_by, read_back=False, in_place=True)
    return int(seen.get["rows"])


@contextmanager
def cached_totals(trips: DataFrame, dates: DataFrame) -> Iterator[DataFrame]:
    """The trips' totals, kept on the executors' disks while the marts that are added up from them are stored.

    They have one row per hour, weekday, month and zone at most, however many trips there are.
    """
    with settings(trips.sparkSession, CACHE_SETTINGS):
        totals = marts.trip_totals(trips, dates).persist(StorageLevel.DISK_ONLY)
    try:
        yield totals
    finally:
        totals.unpersist()


def refresh_all_layers(
    spark: SparkSession, warehouse: Warehouse, layer: str = "all", config: PipelineConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rebuild the chosen layer (or all) from the stored tables; one (layer, model, rows) row per model."""
    if layer not in LAYERS + ("all",):
        raise ValueError(f"unknown layer {layer!r}")
    wanted = LAYERS if layer == "all" else (layer,)
    results: list[tuple[str, str, int]] = []

    def run(layer_name: str, model: str, build: Callable[[], int]) -> None:
        try:
            results.append((layer_name, model, build()))
        except Exception as exc:  # stop at the first failing model and name it
            raise ModelBuildError(model, exc) from exc

    def staged_zones() -> DataFrame:
        return dimensions.stage_zones(warehouse.read(RAW, RAW_ZONES), config.zone_fill)

    if "staging" in wanted:
        run("staging", "stg_trips", lambda: _store(warehouse, STAGING, "stg_trips", cleaning.stage_trips(raw_table(warehouse), config), ("pickup_date",)))

        def zone_view() -> int:
            view = staged_zones()
            view.createOrReplaceTempView(ZONE_VIEW)
            return spark.table(ZONE_VIEW).count()

        run("staging", "stg_zones", zone_view)
    if "core" in wanted:
        run("core", "dim_zone", lambda: _store(warehouse, CORE, "dim_zone", dimensions.dim_zone(staged_zones(), config)))
        run("core", "dim_date", lambda: _store(warehouse, CORE, "dim_date", dimensions.dim_date(spark, config)))
        run("core", "fact_trips", lambda: _store(warehouse, CORE, "fact_trips", fact.fact_trips(warehouse.read(STAGING, "stg_trips")), ("pickup_date",)))
    if "mart" in wanted:
        def fact_df() -> DataFrame:
            return warehouse.read(CORE, "fact_trips")

        def zones() -> DataFrame:
            return warehouse.read(CORE, "dim_zone")

        def dates() -> DataFrame:
            return warehouse.read(CORE, "dim_date")

        with ExitStack() as until_stored:

            @cache
            def totals() -> DataFrame:
                return until_stored.enter_context(cached_totals(fact_df(), dates()))

            run("mart", "mart_hourly_demand", lambda: _store(warehouse, MART, "mart_hourly_demand", marts.mart_hourly_demand(fact_df(), dates(), zones(), totals())))
            run("mart", "mart_revenue_efficiency", lambda: _store(warehouse, MART, "mart_revenue_efficiency", marts.mart_revenue_efficiency(fact_df(), dates(), zones(), totals())))
            run("mart", "mart_route_analysis", lambda: _store(warehouse, MART, "mart_route_analysis", marts.mart_route_analysis(fact_df(), zones(), config)))
            run("mart", "mart_zone_kpis", lambda: _store(warehouse, MART, "mart_zone_kpis", marts.mart_zone_kpis(fact_df(), zones(), config, totals())))
    return spark.createDataFrame(results, "layer string, model string, rows long")


def refresh_fact_for_month(warehouse: Warehouse, month: int, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rewrite the staged and fact partitions whose pickup dates the reload of ``month`` touched.

    The touched dates (before and after the reload) are read from the load
    record; those partitions are recomputed from every file's raw rows and
    replaced, and a touched date left without rows is emptied. Other
    partitions are untouched. Running it twice equals running it once.
    """
    load_month = f"{config.year}-{month:02d}"
    dates = [r.pickup_date for r in reloaded_dates(warehouse, load_month).filter(F.col("pickup_date").isNotNull()).distinct().collect()]
    if dates:
        raw = raw_table(warehouse).filter(F.col("pickup_date").isin(dates))
        staged = cleaning.stage_trips(raw, config)
        for layer, name, df in (
            (STAGING, "stg_trips", staged),
            (CORE, "fact_trips", fact.fact_trips(staged)),
        ):
            seen = Observation(f"dates_{name}")
            observed = df.observe(seen, F.collect_set(F.col("pickup_date").cast("string")).alias("dates"))
            written: set[str] = set()
            # Spark reports no metrics for a plan without rows.
            if not df.isEmpty():
                warehouse.write(observed, layer, name, partition_by=("pickup_date",), replace_partitions=True, read_back=False, in_place=True)
                written = set(seen.get["dates"])
            empty = {str(d) for d in dates} - written
            if empty:
                schema = warehouse.read(layer, name).drop("pickup_date").schema
                blank = warehouse.spark.createDataFrame([], schema)
                for d in sorted(empty):
                    blank.write.mode("overwrite").parquet(f"{warehouse.path(layer, name)}/pickup_date={d}")
    return warehouse.read(CORE, "fact_trips").select(*fact.FACT_COLUMNS)


def stored_models(warehouse: Warehouse, config: PipelineConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """All nine models as they are stored, for tests and exports: nothing is built again."""
    models = {name: warehouse.read(layer, name) for name, layer in STORED_MODELS.items()}
    return {"stg_zones": dimensions.stage_zones(warehouse.read(RAW, RAW_ZONES), config.zone_fill), **models}


def bring_up_to_date(models: TripModels, warehouse: Warehouse) -> None:
    """Load the landed tables and rebuild every model, unless the stored ones come from the same files.

    A build notes size and time of the files it read once all its models are stored.
    """
    spark = warehouse.spark
    files = warehouse.file_versions([models.trip_records, models.manifest, models.zone_lookup])
    if warehouse.exists(STATE, BUILT_FROM) and [row["file"] for row in warehouse.read(STATE, BUILT_FROM).orderBy("file").collect()] == files:
        return
    warehouse.write(spark.createDataFrame([], "file string"), STATE, BUILT_FROM, read_back=False)
    run_ingestion(models, warehouse)
    refresh_all_layers(spark, warehouse, "all", models.config)
    warehouse.write(spark.createDataFrame([(file,) for file in files], "file string"), STATE, BUILT_FROM, read_back=False)
