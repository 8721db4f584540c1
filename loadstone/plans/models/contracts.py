"""Predict contract closure and impute missing amounts from contract terms."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.functions.text import matches_code
from loadstone.plans.models.features import fit_feature_encoder, clipped_log1p
from loadstone.workspace import truncate_lineage

# A small ridge penalty makes the solution unique even though one-hot columns are collinear with the intercept.
L2_REG_PARAM = 1e-3


def predict_closure(contracts: DataFrame, cutoff_date: date) -> DataFrame:
    """Predict closure probability for contracts signed on or after ``cutoff_date`` using logistic regression.

    The model is trained only on earlier contracts. If there are none, every probability is 0.5.
    """
    labelled_df = contracts.dropna(subset=["status", "signed_on"]).withColumn(
        "closed", matches_code(F.col("status"), "CLOSED")
    )
    is_before_cutoff = F.col("signed_on") < cutoff_date
    train_df = labelled_df.where(is_before_cutoff)
    scoring_df = labelled_df.where(~is_before_cutoff)
    if train_df.isEmpty():
        return scoring_df.select(
            "contract_id", "closed", F.lit(0.5).alias("probability")
        )

    numeric_features = {
        "amount": clipped_log1p("amount"),
        "terminals": clipped_log1p("terminals"),
        "fee_rate": F.col("fee_rate"),
    }
    encode = fit_feature_encoder(
        train_df, ["product", "custtype", "auto_renew"], numeric_features
    )
    model = LogisticRegression(regParam=L2_REG_PARAM, tol=1e-4, family="binomial").fit(
        encode(train_df).select(
            "features", F.col("closed").cast("double").alias("label")
        )
    )
    predictions = model.transform(encode(scoring_df))
    return predictions.select(
        "contract_id",
        "closed",
        vector_to_array(F.col("probability"))[1].alias("probability"),
    )


def impute_amounts(contracts: DataFrame, cutoff_date: date) -> DataFrame:
    """Estimate missing amounts (``kind`` 'imputed') and holdout amounts for evaluation (``kind`` 'check').

    Regresses the log amount on the terms of contracts signed before ``cutoff_date``; later
    contracts are held out. If there is no training data, every estimate is 1.
    """
    amount = F.col("amount")
    is_before_cutoff = F.col("signed_on") < cutoff_date
    train_df = contracts.where((amount > 0) & is_before_cutoff)
    kind = F.when(amount.isNull(), "imputed").when(
        (amount > 0) & ~is_before_cutoff, "check"
    )
    scoring_df = contracts.withColumn("kind", kind).where(F.col("kind").isNotNull())
    if train_df.isEmpty():
        return scoring_df.select(
            "contract_id", "kind", "amount", F.lit(1.0).alias("estimate")
        )

    categorical_cols = ["product", "custtype", "auto_renew", "brid"]
    encode = fit_feature_encoder(
        train_df, categorical_cols, {"terminals": clipped_log1p("terminals")}
    )

    # Least squares needs only the mean label and row count for each distinct feature combination.
    aggregated_df = train_df.groupBy(*categorical_cols, "terminals").agg(
        F.avg(F.ln(amount)).alias("label"), F.count("*").alias("rows")
    )
    weighted_examples = truncate_lineage(
        encode(aggregated_df).select("features", "label", "rows")
    )
    model = LinearRegression(regParam=L2_REG_PARAM, weightCol="rows").fit(
        weighted_examples
    )
    predictions = model.transform(encode(scoring_df))
    return predictions.select(
        "contract_id", "kind", "amount", F.exp("prediction").alias("estimate")
    )
