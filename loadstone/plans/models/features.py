"""Feature encoding for dirty columns that preserves every row and category."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.numbers import is_finite

# Outliers are clipped to this many interquartile ranges below Q1 or above Q3.
OUTLIER_FENCE_FACTOR = 3


def clipped_log1p(column: str) -> Column:
    """Return log1p of an amount or count, clipping negative values to 0."""
    return F.when(
        F.col(column).isNotNull(),
        F.log1p(F.greatest(F.col(column).cast("double"), F.lit(0.0))),
    )


def fit_feature_encoder(
    train_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_features: Mapping[str, Column],
) -> Callable[[DataFrame], DataFrame]:
    """Fit an encoder on ``train_df`` only and return a function that adds a ``features`` column.

    Categories, including null, are one-hot encoded into a sparse vector; unseen ones encode as all
    zeros. Null and non-finite numbers are imputed with the median and flagged as missing.
    """
    level_cols, index_cols, onehot_cols = (
        [f"_{name}_{suffix}" for name in categorical_cols]
        for suffix in ("level", "place", "code")
    )
    # Serialize to JSON so that null and the empty string get their own labels.
    level_exprs = {
        level_col: F.to_json(F.array(name))
        for level_col, name in zip(level_cols, categorical_cols)
    }
    numeric_exprs = _clean_numeric_features(train_df, numeric_features)
    stages = [
        StringIndexer(
            inputCols=level_cols,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=onehot_cols),
        VectorAssembler(inputCols=[*onehot_cols, *numeric_exprs], outputCol="features"),
    ]
    encoder = Pipeline(stages=stages).fit(
        train_df.withColumns(level_exprs | numeric_exprs)
    )
    return lambda df: encoder.transform(
        df.withColumns(level_exprs | numeric_exprs)
    ).drop(*level_cols, *index_cols, *onehot_cols, *numeric_exprs)


def _clean_numeric_features(
    train_df: DataFrame, numeric_features: Mapping[str, Column]
) -> dict[str, Column]:
    finite_features = {
        name: F.when(is_finite(feature), feature)
        for name, feature in numeric_features.items()
    }
    quartiles = train_df.agg(
        *(
            F.percentile_approx(feature, [0.25, 0.5, 0.75])
            for feature in finite_features.values()
        )
    ).first()
    cleaned = {}
    for (name, feature), feature_quartiles in zip(finite_features.items(), quartiles):
        q1, median, q3 = feature_quartiles or (0.0, 0.0, 0.0)
        margin = OUTLIER_FENCE_FACTOR * (q3 - q1)
        imputed = F.coalesce(feature, F.lit(median))
        cleaned[f"_{name}_value"] = F.least(
            F.greatest(imputed, F.lit(q1 - margin)), F.lit(q3 + margin)
        )
        cleaned[f"_{name}_missing"] = feature.isNull().cast("double")
    return cleaned
