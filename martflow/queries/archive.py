"""Readers for the data directory, and a scratch namespace to replay it into."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from martflow.config import ENTITIES, Config, load_retail_config
from martflow.layers.bronze import append_rows, file_index_table
from martflow.operators.rules import Rule
from martflow.session import run_concurrently
from martflow.sources import storage
from martflow.sources.landing import restore_entities
from martflow.sources.loads import LoadTable
from martflow.sources.tables import create_namespace, register_parquet, scan_table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_bronze(
    spark: SparkSession, data_dir: str, *entities: str
) -> dict[str, DataFrame]:
    """Read the unvalidated rows of the given entities (all four by default), keyed by entity."""
    readers = {
        entity: partial(read_table, spark, data_dir, f"raw_{entity}")
        for entity in entities or ENTITIES
    }
    return run_concurrently(spark, readers)


def read_silver(spark: SparkSession, data_dir: str, *entities: str) -> list[DataFrame]:
    """Read the rows of the given entities (all four by default) that pass the retail rules. Nothing is written."""
    silver_config = load_retail_config().silver
    return [
        silver_config[entity].validate(df)
        for entity, df in read_bronze(spark, data_dir, *entities).items()
    ]


def retail_rules() -> dict[str, tuple[Rule, ...]]:
    """Return the retail data quality rules, keyed by entity."""
    return {
        name: entity.data_quality_filters
        for name, entity in load_retail_config().silver.items()
    }


def split_deliveries(df: DataFrame, *cutoffs: str) -> list[DataFrame]:
    """Split rows into consecutive `landed_on` ranges: one ending before each ISO date cutoff, then the remainder."""
    landed_on = col("landed_on")
    lower_bounds = [
        lit(True),
        *(landed_on >= lit(cutoff).cast("date") for cutoff in cutoffs),
    ]
    upper_bounds = [
        *(landed_on < lit(cutoff).cast("date") for cutoff in cutoffs),
        lit(True),
    ]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_bounds, upper_bounds)
    ]


def read_bronze_deliveries(
    spark: SparkSession, data_dir: str, *cutoffs: str, only: Sequence[str] = ENTITIES
) -> list[dict[str, DataFrame]]:
    """Apply `split_deliveries` to several entities, returning each delivery's unvalidated rows keyed by entity."""
    raw_dfs = read_bronze(spark, data_dir, *only)
    return [
        dict(zip(raw_dfs, splits))
        for splits in zip(*(split_deliveries(df, *cutoffs) for df in raw_dfs.values()))
    ]


def create_summary_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame of run metrics, such as row counts. Values are cast to the DDL `schema`."""
    fields = StructType.fromDDL(schema).fields
    table = pa.table(
        {field.name: [row[index] for row in rows] for index, field in enumerate(fields)}
    )
    return spark.createDataFrame(table).select(
        [col(field.name).cast(field.dataType) for field in fields]
    )


@dataclass(frozen=True)
class Workspace:
    """A scratch namespace with its landing and checkpoint directories, on the cluster's shared storage."""

    spark: SparkSession
    namespace: str
    folder: str

    @classmethod
    def create(cls, spark: SparkSession) -> Workspace:
        workspace = cls(
            spark, f"martflow_{storage.unique_name()}", storage.scratch_folder(spark)
        )
        create_namespace(spark, workspace.namespace, f"{workspace.folder}/tables")
        return workspace

    def table(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def read(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.table(name))

    def read_with_origins(self, name: str) -> DataFrame:
        """Read a bronze, silver or quarantine table, including its lineage columns."""
        return LoadTable.open(self.spark, self.table(name)).rows()

    def read_file_indexes(self) -> DataFrame:
        """Return all files ingested into bronze, with their `entity`."""
        indexes = (
            self.read(file_index_table(f"bronze_{name}")).withColumn(
                "entity", lit(name)
            )
            for name in ENTITIES
        )
        return reduce(DataFrame.union, indexes)

    def checkpoint(self, name: str) -> str:
        return f"{self.folder}/checkpoints/{name}"

    def config(self, *overlays: str) -> Config:
        """Load the retail configuration with this workspace's namespace and paths."""
        paths = {
            "landing": f"{self.folder}/landing",
            "checkpoints": f"{self.folder}/checkpoints",
        }
        return load_retail_config(*overlays, namespace=self.namespace, **paths)

    def _for_each(self, func: Callable[[str], object], entities: Iterable[str]) -> None:
        run_concurrently(
            self.spark, {entity: partial(func, entity) for entity in entities}
        )

    def attach_bronze(self, data_dir: str, *entities: str) -> None:
        """Register the data directory's raw tables as this workspace's bronze tables, without copying them."""

        def register_table(entity: str) -> None:
            register_parquet(
                self.spark,
                self.table(f"bronze_{entity}"),
                f"{data_dir}/raw_{entity}.parquet",
            )

        self._for_each(register_table, entities or ENTITIES)

    def append_bronze(self, entity_dfs: Mapping[str, DataFrame]) -> None:
        """Append one delivery to this workspace's bronze tables as plain Parquet files, like an external writer."""

        def append(entity: str) -> None:
            entity_dfs[entity].write.format("parquet").mode("append").saveAsTable(
                self.table(f"bronze_{entity}")
            )

        self._for_each(append, entity_dfs)

    def load_bronze(self, entity_dfs: Mapping[str, DataFrame]) -> None:
        """Append one delivery to this workspace's bronze tables as a load, so that they can be rewritten."""
        self._for_each(
            lambda entity: append_rows(
                entity_dfs[entity], self.table(f"bronze_{entity}")
            ),
            entity_dfs,
        )

    def land(self, files: DataFrame, config: Config, traceable: bool = False) -> None:
        """Restore archived files to the landing directories of the configured entities."""
        landing_dirs = {
            name: entity.source_path for name, entity in config.bronze.items()
        }
        lookback_entities = [
            name
            for name, entity in config.bronze.items()
            if entity.lookback_days is not None
        ]
        restore_entities(files, landing_dirs, lookback_entities, traceable)
