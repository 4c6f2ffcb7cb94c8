"""The model chain over one folder of landed tables, built lazily.

``TripModels`` wires the operators together: manifest -> current files -> raw
trips -> staged trips -> fact, and zone lookup -> staged zones -> zone
dimension, plus the calendar. Attributes are DataFrames (plans, not data):
nothing runs until a job writes or collects.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripcraft.config import DEFAULT_CONFIG, PipelineConfig
from tripcraft.operators import cleaning, dimensions, fact
from tripcraft.sources import landed, tables, trips, zones


class TripModels:
    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        config: PipelineConfig = DEFAULT_CONFIG,
        manifest: DataFrame | None = None,
    ):
        """``manifest`` replaces the landed-file manifest of ``data_dir`` when given."""
        self.spark = spark
        self.data_dir = data_dir
        self.config = config
        if manifest is not None:
            self.__dict__["manifest"] = manifest

    # Landed inputs -------------------------------------------------------
    @cached_property
    def trip_records(self) -> DataFrame:
        return tables.read_input(self.spark, self.data_dir, tables.TRIP_RECORDS)

    @cached_property
    def manifest(self) -> DataFrame:
        return tables.read_input(self.spark, self.data_dir, tables.LANDED_FILES)

    @cached_property
    def zone_lookup(self) -> DataFrame:
        return tables.read_input(self.spark, self.data_dir, tables.ZONE_LOOKUP)

    # Raw layer -------------------------------------------------------------
    @cached_property
    def validated_files(self) -> DataFrame:
        return landed.validate_landed_files(self.manifest, self.config.year)

    @cached_property
    def current_files(self) -> DataFrame:
        return landed.current_files(self.validated_files, self.config.year, self.config.months)

    @cached_property
    def current_file_ids(self) -> list[int]:
        return landed.collect_file_ids(self.current_files)

    @cached_property
    def raw_trips(self) -> DataFrame:
        """Rows of each chosen month's current file, plus ``pickup_date``."""
        return trips.raw_trip_table(self.trip_records, self.current_file_ids)

    @cached_property
    def raw_zones(self) -> DataFrame:
        return zones.read_zone_lookup(self.zone_lookup)

    # Staging and core ------------------------------------------------------
    @cached_property
    def stg_trips(self) -> DataFrame:
        return cleaning.stage_trips(self.raw_trips, self.config)

    @cached_property
    def stg_trips_basic(self) -> DataFrame:
        return cleaning.stage_trips_basic(self.raw_trips, self.config)

    @cached_property
    def stg_zones(self) -> DataFrame:
        return dimensions.stage_zones(self.raw_zones, self.config.zone_fill)

    @cached_property
    def dim_zone(self) -> DataFrame:
        return dimensions.dim_zone(self.stg_zones, self.config)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.config)

    @cached_property
    def fact_trips(self) -> DataFrame:
        return fact.fact_trips(self.stg_trips)
