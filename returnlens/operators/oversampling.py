"""Minority class oversampling with SMOTE (Chawla et al., 2002) and ADASYN (He et al., 2008).

Both interpolate between a minority row and one of its nearest minority neighbours. They differ in
how many samples they generate per minority row. Categorical codes are interpolated as numeric values.
"""

import logging
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, get, least, lit, sequence

from returnlens.functions.common import total
from returnlens.functions.draws import DEFAULT_SEED, RowRandom
from returnlens.operators.classes import ClassSizes
from returnlens.operators.joins import choose_join_strategy, lookup_join
from returnlens.operators.neighbours import EXACT, Reach, nearest_neighbours
from returnlens.operators.ordering import shuffle_rows
from returnlens.schema import Z_FEATURES
from returnlens.sources.tables import create_local_df
from returnlens.workspace import Store, keep

NEIGHBOURS = 5

# Original rows have copy_no 0. Synthetic rows reuse their base row's ID, with copy_no starting at 1.
ROW_KEY = ("transaction_id", "copy_no")

_COPIES_PER_RUN = 10_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Oversampler:
    """Oversamples a feature matrix. The input is scanned repeatedly, so it should be cheap to read.

    Neighbour searches run once, on first use, and are shared by both methods. ``store`` persists their results.
    """

    rows: DataFrame
    seed: int = DEFAULT_SEED
    k: int = NEIGHBOURS
    reach: Reach = EXACT
    store: Store = keep

    @cached_property
    def sizes(self) -> ClassSizes:
        return ClassSizes.of(self.rows)

    @property
    def minority(self) -> DataFrame:
        return self.rows.where(col("returned") == self.sizes.minority_label)

    @cached_property
    def neighbours(self) -> DataFrame:
        """Each minority row's k nearest neighbours within the minority class, excluding itself."""
        return nearest_neighbours(
            self.minority,
            "transaction_id",
            Z_FEATURES,
            self.k,
            True,
            self.reach,
            self.store,
        )

    @cached_property
    def allocation(self) -> DataFrame:
        """The majority neighbour count and resulting ADASYN sample count for each minority row.

        Sample counts are rounded half to even per row, so the classes are only approximately balanced.
        ``n_synthetic`` is null if no minority row has a majority neighbour.
        """
        is_minority = col("returned") == self.sizes.minority_label
        neighbours = nearest_neighbours(
            self.rows,
            "transaction_id",
            Z_FEATURES,
            self.k,
            is_minority,
            self.reach,
            self.store,
        )
        labels = self.rows.select(
            col("transaction_id").alias("neighbour_id"), "returned"
        )
        majority_counts = self.store(
            lookup_join(neighbours, labels, ["neighbour_id"])
            .groupBy("transaction_id")
            .agg(count_if(~is_minority).cast("int").alias("n_majority"))
        )
        total_majority = majority_counts.agg(F.sum("n_majority")).first()[0]
        if total_majority:
            sample_counts = [
                round(Fraction(n * self.sizes.shortfall, total_majority))
                for n in range(self.k + 1)
            ]
            n_synthetic = get(lit(sample_counts), "n_majority")
        else:
            logger.warning(
                "No minority row has a majority neighbour, so ADASYN adds no rows."
            )
            n_synthetic = lit(None)
        return majority_counts.withColumns(
            {
                "hardness": col("n_majority") / self.k,
                "n_synthetic": n_synthetic.cast("bigint"),
            }
        )

    def smote(self) -> DataFrame:
        """Generate enough rows to balance the classes, sampling base rows uniformly from the minority class.

        ``copy_no`` is sequential across all synthetic rows.
        """
        ids = self.minority.select("transaction_id")
        indexed_ids = shuffle_rows(
            ids,
            [],
            RowRandom(self.seed, "transaction_id").bits("place"),
            ["transaction_id"],
        )
        keys = self.rows.sparkSession.range(1, self._rows_added("smote") + 1).toDF(
            "copy_no"
        )
        samples = keys.withColumn(
            "place",
            RowRandom(self.seed, "copy_no").integer("base", 0, self.sizes.minority - 1),
        )
        base_keys = lookup_join(
            samples, self.store(indexed_ids.drop("group_size")), ["place"]
        )
        return self._interpolate(base_keys, "smote")

    def balanced(self) -> DataFrame:
        """Union the original and SMOTE rows, keeping ``ROW_KEY``, label and features. SMOTE rows are persisted."""
        original, synthetic = (
            df.drop("neighbour_id", "gap")
            for df in (mark_as_original(self.rows), self.smote())
        )
        return original.unionByName(self.store(synthetic))

    def adasyn(self) -> DataFrame:
        """Generate synthetic rows according to ``allocation``. ``copy_no`` restarts for each minority row."""
        chunk_end = least(col("first_copy") + _COPIES_PER_RUN - 1, col("n_synthetic"))
        # The allocation can be skewed towards a few hard examples, so distribute their samples across tasks in chunks.
        base_keys = (
            self.allocation.where("n_synthetic > 0")
            .withColumn(
                "first_copy",
                explode(sequence(lit(1), "n_synthetic", lit(_COPIES_PER_RUN))),
            )
            .repartition("transaction_id", "first_copy")
            .withColumn("copy_no", explode(sequence("first_copy", chunk_end)))
        )
        return self._interpolate(base_keys, "adasyn")

    def class_report(self, *methods: str) -> DataFrame:
        """Return class counts before oversampling and after each given method (``smote`` or ``adasyn``)."""
        synthetic_counts = {"original": 0} | {
            method: self._rows_added(method) for method in methods
        }
        label = self.sizes.minority_label
        stages = [
            (
                stage,
                self.sizes.kept + count * (1 - label),
                self.sizes.returned + count * label,
                count,
            )
            for stage, count in synthetic_counts.items()
        ]
        schema = "stage string, n_kept bigint, n_returned bigint, n_synthetic bigint"
        return create_local_df(self.rows.sparkSession, stages, schema)

    def _rows_added(self, method: str) -> int:
        if self.sizes.minority < 2:
            return 0
        return (
            self.sizes.shortfall
            if method == "smote"
            else self.allocation.agg(total("n_synthetic")).first()[0]
        )

    def _interpolate(self, base_keys: DataFrame, method: str) -> DataFrame:
        """For each ``ROW_KEY``, interpolate towards a random ``neighbour_id`` by a random fraction ``gap``."""
        rng = RowRandom(self.seed, *ROW_KEY)
        position = rng.integer(
            f"{method}:neighbour", 1, min(self.k, self.sizes.minority - 1)
        ).cast("int")
        samples = base_keys.select(
            *ROW_KEY,
            position.alias("position"),
            rng.uniform(f"{method}:gap").alias("gap"),
        )
        pairs = self.store(
            lookup_join(
                samples,
                self.neighbours.drop("distance"),
                ["transaction_id", "position"],
            )
        )

        base_df = self.minority.select("transaction_id", "returned", *Z_FEATURES)
        neighbour_df = base_df.drop("returned").toDF(
            "neighbour_id", *[f"end_{name}" for name in Z_FEATURES]
        )
        join = choose_join_strategy(base_df)
        joined = join(
            join(pairs, neighbour_df, ["neighbour_id"], "inner"),
            base_df,
            ["transaction_id"],
            "inner",
        )
        interpolated_cols = [
            (col(z) + col("gap") * (col(f"end_{z}") - col(z))).alias(z)
            for z in Z_FEATURES
        ]
        return joined.select(
            *ROW_KEY, "returned", "neighbour_id", "gap", *interpolated_cols
        )


def mark_as_original(rows: DataFrame) -> DataFrame:
    """Align original rows with the synthetic row schema so the two can be unioned."""
    return rows.select(
        "transaction_id",
        lit(0).cast("bigint").alias("copy_no"),
        "returned",
        lit(None).cast("bigint").alias("neighbour_id"),
        lit(None).cast("double").alias("gap"),
        *Z_FEATURES,
    )
