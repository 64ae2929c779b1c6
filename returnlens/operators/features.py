"""Encode and standardize transactions into the ten model input features."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    stddev_pop,
    when,
    zeroifnull,
)

from returnlens.functions.common import any_null, total
from returnlens.functions.statistics import varies
from returnlens.operators.joins import Join, choose_join_strategy
from returnlens.operators.ordering import rank_rows
from returnlens.schema import FEATURES, TEXT_FEATURES, Z_FEATURES
from returnlens.sources.files import read_text, write_text
from returnlens.workspace import keep, materialize

# Maps each feature to its unscaled numeric column.
_NUMBER_COLUMNS = {
    feature: f"{feature}_code" if feature in TEXT_FEATURES else feature
    for feature in FEATURES
}

_CODES_SCHEMA = "feature string, level string, code int, n_rows bigint"


def is_usable() -> Column:
    """Return a predicate for rows usable in training: all ten features and the label are non-null."""
    return ~any_null([*FEATURES, "returned"])


def usable_outcomes(transactions: DataFrame) -> DataFrame:
    """Return the deduplicated IDs and labels of usable transactions."""
    return (
        transactions.where(is_usable()).select("transaction_id", "returned").distinct()
    )


def row_usage(transactions: DataFrame) -> DataFrame:
    """Return a single-row summary of total, duplicate, incomplete and usable row counts."""
    row_counts = transactions.groupBy(
        "transaction_id", is_usable().alias("usable")
    ).agg(count("*").alias("n"))
    return row_counts.agg(
        total("n").alias("n_rows"),
        total(col("n") - 1).alias("n_repeated"),
        count_if(~col("usable")).alias("n_incomplete"),
        count_if("usable").alias("n_usable"),
    )


@dataclass(frozen=True)
class TextCodes:
    """Ordinal encoder that maps each categorical level to its rank in Unicode code-point order.

    The mapping is kept in a DataFrame and applied with joins, so it scales to high-cardinality free text.
    Spark ML's ``StringIndexer`` would collect the levels to the driver and sort them by UTF-16 code unit.
    """

    table: DataFrame

    @classmethod
    def fit(cls, transactions: DataFrame) -> "TextCodes":
        levels = (
            transactions.unpivot([], list(TEXT_FEATURES), "feature", "level")
            .where(isnotnull("level"))
            .groupBy("feature", "level")
            .agg(count("*").alias("n_rows"))
        )
        ranked = rank_rows(levels, ["feature"], ["level"], "rank")
        code = (col("rank") - 1).cast("int")
        return cls(
            materialize(ranked.select("feature", "level", code.alias("code"), "n_rows"))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextCodes":
        return cls(spark.read.schema(_CODES_SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        self.table.write.mode("overwrite").parquet(path)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``FEATURE_code`` for each categorical feature; null for a missing or unseen level."""
        for feature in TEXT_FEATURES:
            codes = self.table.where(col("feature") == feature).select(
                col("level").alias(feature), col("code").alias(_NUMBER_COLUMNS[feature])
            )
            df = self._join(df, codes, [feature], "left")
        return df

    @cached_property
    def _join(self) -> Join:
        return choose_join_strategy(self.table)


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and population standard deviation for z-scoring. Constant features scale to 0."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, encoded: DataFrame) -> "Scaling":
        numeric_cols = [
            col(column).cast("double") for column in _NUMBER_COLUMNS.values()
        ]
        means, stddevs = encoded.agg(
            array(
                *[
                    when(varies(x), avg(x)).otherwise(zeroifnull(F.min(x)))
                    for x in numeric_cols
                ]
            ),
            array(*[when(varies(x), stddev_pop(x)) for x in numeric_cols]),
        ).first()
        return cls(
            dict(zip(FEATURES, means)),
            {name: value or 1.0 for name, value in zip(FEATURES, stddevs)},
        )

    def z_columns(self) -> dict[str, Column]:
        return {
            f"z_{feature}": (col(column) - self.means[feature])
            / self.deviations[feature]
            for feature, column in _NUMBER_COLUMNS.items()
        }

    def apply(self, encoded: DataFrame) -> DataFrame:
        """Replace the encoded and numeric features with their standardized ``z_`` columns."""
        return encoded.withColumns(self.z_columns()).drop(*_NUMBER_COLUMNS.values())


@dataclass(frozen=True)
class FeatureSpace:
    """Fitted encoder and scaler that apply the training-time preprocessing to new transactions."""

    codes: TextCodes
    scaling: Scaling

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureSpace":
        scaler = Scaling(**json.loads(read_text(spark, f"{path}/scaling.json")))
        return cls(TextCodes.load(spark, f"{path}/codes"), scaler)

    def save(self, path: str) -> None:
        self.codes.save(f"{path}/codes")
        write_text(
            self.codes.table.sparkSession,
            f"{path}/scaling.json",
            json.dumps(asdict(self.scaling), indent=2),
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add ``status`` (ok, missing_feature or unseen_level) and the ``z_`` columns, which are null unless ok."""
        status = (
            when(any_null(FEATURES), "missing_feature")
            .when(
                any_null(_NUMBER_COLUMNS[feature] for feature in TEXT_FEATURES),
                "unseen_level",
            )
            .otherwise("ok")
        )
        z_columns = [
            when(col("status") == "ok", z).alias(name)
            for name, z in self.scaling.z_columns().items()
        ]
        return (
            self.codes.apply(df)
            .withColumn("status", status)
            .select(*df.columns, "status", *z_columns)
        )


def encode_features(transactions: DataFrame, encoder: TextCodes) -> DataFrame:
    """Encode and deduplicate usable transactions, selecting only numeric columns to avoid shuffling strings."""
    encoded = encoder.apply(transactions.where(is_usable()))
    return encoded.select(
        "transaction_id", "returned", *_NUMBER_COLUMNS.values()
    ).distinct()


def standardize(transactions: DataFrame) -> tuple[FeatureSpace, DataFrame]:
    """Fit the encoder on all rows and the scaler on usable rows; return both with the feature matrix."""
    encoder = TextCodes.fit(transactions)
    encoded = keep(encode_features(transactions, encoder))
    scaler = Scaling.fit(encoded)
    return FeatureSpace(encoder, scaler), scaler.apply(encoded).select(
        "transaction_id", *Z_FEATURES, "returned"
    )
