"""A Parquet table that supports upserts and deletes, for clusters without a table format that provides them."""

import json
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import BooleanType, IntegralType, StructField, StructType

from returnlens.operators.joins import choose_join_strategy
from returnlens.sources.files import list_names, read_text, write_text
from returnlens.sources.tables import create_local_df, materialize_table
from returnlens.workspace import materialize

DELETED = "_deleted"

BATCHES_PER_SNAPSHOT = 16

_FILE_LIST = "_files.json"


class KeyRange(NamedTuple):
    """A data file's path relative to the table root, with the min and max of its first key column."""

    file: str
    lo: float
    hi: float


Layer = list[KeyRange]


class KeyedTable:
    """A merge-on-read table with one row per key, updated in numbered batches and range-partitioned by key.

    A batch writes only its changed rows, to ``changes/BATCH``. Periodic compaction merges the changes
    into the files whose key ranges they affect, and ``snapshots/BATCH`` references the other files without
    rewriting them. Lookups also prune files by key range if the first key column is an integer.

    A directory is committed once its manifest is written, so a partially written batch is invisible
    and can safely be retried. Only one writer may run at a time, and keys must not be null.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.columns = schema.fieldNames()
        is_integral_key = isinstance(schema[key[0]].dataType, IntegralType)
        self._place = col(key[0]).cast("double") if is_integral_key else lit(0.0)

    def has_batch(self, batch: int) -> bool:
        return self._layer(f"changes/{batch}") is not None

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 if there is none."""
        return next((batch + 1 for batch, _ in self._committed("changes")), 0)

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Upsert one row per key. Do nothing if this batch is already committed.

        Rows whose ``DELETED`` column is true are tombstones and delete their key.
        """
        if self.has_batch(batch):
            return
        self._write(rows, f"changes/{batch}")
        base, *changes = self._layers()
        if len(changes) >= BATCHES_PER_SNAPSHOT:
            (affected_files,) = self._narrow(
                [base], self._scan([entry for layer in changes for entry in layer])
            )
            self._write(
                self._merge([affected_files, *changes]),
                f"snapshots/{batch}",
                sorted(set(base) - set(affected_files)),
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before batch ``before``."""
        return self._merge(self._layers(before))

    def read_keys(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, filtered to the distinct, materialized ``keys_df``, which may hold just the first key column."""
        join_keys = [name for name in self.key if name in keys_df.columns]
        layers = self._narrow(self._layers(before), keys_df)
        lookup_df = keys_df.select(*join_keys)
        if not any(layers):
            return self._merge([])
        join = choose_join_strategy(lookup_df)
        return self._merge(
            layers, lambda rows: join(rows, lookup_df, join_keys, "left_semi")
        )

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows inserted or updated by one batch."""
        return self._merge([self._layer(f"changes/{batch}")])

    def _layer(self, subdir: str) -> Layer | None:
        if _FILE_LIST not in list_names(self.spark, f"{self.path}/{subdir}"):
            return None
        manifest = read_text(self.spark, f"{self.path}/{subdir}/{_FILE_LIST}")
        return (
            [KeyRange(*entry) for entry in json.loads(manifest)]
            if manifest.endswith("\n")
            else None
        )

    def _committed(
        self, kind: str, before: int | None = None
    ) -> Iterator[tuple[int, Layer]]:
        """Yield the committed ``changes`` or ``snapshots`` with their batch IDs, latest first."""
        for batch in sorted(
            map(
                int, filter(str.isdigit, list_names(self.spark, f"{self.path}/{kind}"))
            ),
            reverse=True,
        ):
            if (before is None or batch < before) and (
                layer := self._layer(f"{kind}/{batch}")
            ) is not None:
                yield batch, layer

    def _layers(self, before: int | None = None) -> list[Layer]:
        """Return the latest snapshot, if any, and the subsequent change layers, oldest first."""
        snapshot_batch, snapshot = next(
            self._committed("snapshots", before), (-1, None)
        )
        since_snapshot = takewhile(
            lambda change: change[0] > snapshot_batch,
            self._committed("changes", before),
        )
        changes = [layer for _, layer in sorted(since_snapshot)]
        return changes if snapshot is None else [snapshot, *changes]

    def _narrow(self, layers: list[Layer], keys_df: DataFrame) -> list[Layer]:
        """Prune each layer to the files whose key range contains at least one of the keys."""
        bounds = {
            bound
            for layer in layers
            for _, lo, hi in layer
            for bound in (lo, math.nextafter(hi, math.inf))
        }
        if not bounds:
            return layers
        splits = [-math.inf, *sorted(bounds), math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol="place", outputCol="bucket")
        buckets = (
            bucketizer.transform(keys_df.select(self._place.alias("place")))
            .select("bucket")
            .distinct()
        )
        bucket_starts = [
            *sorted(splits[int(bucket)] for (bucket,) in buckets.collect()),
            math.inf,
        ]
        return [
            [
                entry
                for entry in layer
                if bucket_starts[bisect_left(bucket_starts, entry.lo)] <= entry.hi
            ]
            for layer in layers
        ]

    def _merge(
        self,
        layers: list[Layer],
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return the latest row per key, excluding deleted keys. ``key_filter`` is applied before any shuffle."""
        layer_dfs = [self._scan(layer) for layer in layers if layer]
        if not layer_dfs:
            return create_local_df(self.spark, [], self.schema)
        rows = key_filter(layer_dfs[0])
        if len(layer_dfs) > 1:
            indexed_dfs = [
                df.withColumn("_layer", lit(index))
                for index, df in enumerate(layer_dfs[1:])
            ]
            changes = key_filter(reduce(DataFrame.unionByName, indexed_dfs))
            row_num = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("_layer"))
            )
            latest_changes = (
                changes.withColumn("_age", row_num)
                .where("_age = 1")
                .drop("_age", "_layer")
            )
            rows = rows.join(changes, self.key, "left_anti").unionByName(latest_changes)
        return rows.where(~col(DELETED)).select(*self.columns)

    def _scan(self, layer: Layer) -> DataFrame:
        file_schema = StructType(
            [*self.schema.fields, StructField(DELETED, BooleanType())]
        )
        return self.spark.read.schema(file_schema).parquet(
            *[f"{self.path}/{entry.file}" for entry in layer]
        )

    def _write(
        self, rows: DataFrame, subdir: str, reused_files: Sequence[KeyRange] = ()
    ) -> None:
        is_deleted = (
            col(DELETED) if DELETED in rows.columns else lit(False).alias(DELETED)
        )
        # Range partitioning samples its input in an extra pass, so materialize first to avoid recomputation.
        partitioned_df = materialize(
            rows.select(*self.columns, is_deleted)
        ).repartitionByRange(*self.key)
        written_df = materialize_table(
            partitioned_df.sortWithinPartitions(*self.key), f"{self.path}/{subdir}"
        )
        file_stats = (
            written_df.groupBy("_metadata.file_name")
            .agg(F.min(self._place), F.max(self._place))
            .collect()
        )
        layer = [
            *reused_files,
            *[KeyRange(f"{subdir}/{name}", lo, hi) for name, lo, hi in file_stats],
        ]
        write_text(
            self.spark, f"{self.path}/{subdir}/{_FILE_LIST}", json.dumps(layer) + "\n"
        )
