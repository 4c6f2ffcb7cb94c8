"""tripcraft: taxi trip analytics on Spark.

Loads monthly trip files and the zone lookup into date-partitioned raw tables,
cleans and models them as a star schema (staged trips, trip fact, zone and
calendar dimensions), builds demand, revenue, route and zone KPI marts, runs
data-quality checks, profiles the raw data and exports marts as CSV.

Every operator is a function from DataFrames to a DataFrame, so Catalyst sees
the whole plan; only the job functions in ``tripcraft.plans`` write tables.
"""

from tripcraft.config import PipelineConfig, DEFAULT_CONFIG

__all__ = ["PipelineConfig", "DEFAULT_CONFIG"]
