"""Class counts, class weights and stratified splits for the binary outcome."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    try_divide,
    when,
)

from returnlens.functions.draws import DEFAULT_SEED, RowRandom
from returnlens.operators.ordering import shuffle_rows

TEST_SHARE = 0.2


@dataclass(frozen=True)
class ClassSizes:
    kept: int
    returned: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassSizes":
        return cls(
            *df.agg(
                count_if(col("returned") == 0), count_if(col("returned") == 1)
            ).first()
        )

    @property
    def total(self) -> int:
        return self.kept + self.returned

    @property
    def minority_label(self) -> int:
        """The less frequent value of ``returned``; 1 on a tie."""
        return int(self.returned <= self.kept)

    @property
    def minority(self) -> int:
        return min(self.kept, self.returned)

    @property
    def shortfall(self) -> int:
        """The number of additional minority rows needed to balance the classes."""
        return abs(self.kept - self.returned)

    @property
    def kept_per_return(self) -> float:
        return self.kept / self.returned if self.returned else 1.0

    def balanced_weight(self) -> Column:
        """Return a sample weight that gives every class present the same total weight."""
        n_classes = 2 if self.minority else 1
        class_size = when(col("returned") == 1, self.returned).otherwise(self.kept)
        return try_divide(lit(self.total / n_classes), class_size)


def class_weight(weight: float) -> Column:
    """Return a sample weight of ``weight`` for returned purchases and 1 for kept purchases."""
    return when(col("returned") == 1, float(weight)).otherwise(1.0)


def hold_out(
    df: DataFrame, test_fraction: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a stratified ``split``: ``test`` for exactly ``test_fraction`` of each class (rounded), else ``train``.

    The assignment depends only on the seed and the set of unique transaction ids.
    """
    shuffled = _shuffle_within_classes(df, ["transaction_id"], seed, "hold_out")
    is_test = col("place") < floor(col("group_size") * test_fraction + 0.5)
    return shuffled.select(
        *df.columns, when(is_test, "test").otherwise("train").alias("split")
    )


def assign_stratified_folds(
    df: DataFrame,
    fold_counts: Sequence[int],
    key_cols: Sequence[str] = ("transaction_id",),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``fold_of_K`` for each K in ``fold_counts``. Within a class, fold sizes differ by at most one."""
    fold_cols = [
        (col("place") % n_folds).cast("int").alias(f"fold_of_{n_folds}")
        for n_folds in fold_counts
    ]
    return _shuffle_within_classes(df, key_cols, seed, "folds").select(
        *df.columns, *fold_cols
    )


def split_report(df: DataFrame) -> DataFrame:
    """Compute the row count, share of rows and return rate of each split."""
    split_stats = df.groupBy("split").agg(
        count("*").alias("n_rows"), avg("returned").alias("return_rate")
    )
    share = col("n_rows") / F.sum("n_rows").over(Window.partitionBy())
    return split_stats.select("split", "n_rows", share.alias("share"), "return_rate")


def _shuffle_within_classes(
    df: DataFrame, key_cols: Sequence[str], seed: int, salt: str
) -> DataFrame:
    return shuffle_rows(
        df, ["returned"], RowRandom(seed, *key_cols).bits(salt), key_cols
    )
