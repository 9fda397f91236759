"""Estimate, from a session's views and searches, the probability that its recommendations score zero."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, exp, expr, lit, when

from nextbuy.functions.events import is_search, is_view, viewed_item
from nextbuy.operators.catalog import attach_domain

# Session activity volume, and how concentrated the views are on a single item and a single domain.
_FEATURE_EXPRESSIONS = (
    "double(views = 0)",
    "log1p(views)",
    "log1p(searches)",
    "log1p(items)",
    "log1p(domains)",
    "top_item_views / greatest(views, 1)",
    "top_domain_views / greatest(views, 1)",
    "log1p(top_domain_views)",
)


def session_features(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count each session's views, searches, distinct items and domains, and views of its top item and domain."""
    per_item = events.groupBy("seq", viewed_item().alias("item_id")).agg(
        count_if(is_view()).alias("views"), count_if(is_search()).alias("searches")
    )
    totals = [F.sum(name).alias(name) for name in ("views", "searches")]
    per_domain = (
        attach_domain(per_item, catalog)
        .groupBy("seq", "domain_id")
        .agg(
            *totals,
            count("item_id").alias("items"),
            F.max("views").alias("top_item_views"),
        )
    )
    return per_domain.groupBy("seq").agg(
        *totals,
        F.sum("items").alias("items"),
        count("domain_id").alias("domains"),
        F.max("top_item_views").alias("top_item_views"),
        F.max(when(col("domain_id").isNotNull(), col("views")).otherwise(0)).alias(
            "top_domain_views"
        ),
    )


def fit_risk_model(
    examples: DataFrame, label_col: str, regularization: float = 0.01
) -> Column:
    """Fit a logistic regression that predicts the boolean ``label_col`` from staged ``session_features``.

    Returns the predicted probability as a column expression over those features. It is null if there are no
    examples, and constant if they all have the same label.
    """
    (positive_rate,) = examples.agg(avg(col(label_col).cast("double"))).first()
    if positive_rate in (None, 0, 1):
        return lit(positive_rate).cast("double")
    features = [expr(expression) for expression in _FEATURE_EXPRESSIONS]
    train_df = examples.select(
        array_to_vector(array(*features)), col(label_col).cast("double")
    ).toDF("features", "label")
    model = LogisticRegression(regParam=regularization, maxIter=30).fit(train_df)
    log_odds = sum(
        (
            weight * value
            for weight, value in zip(model.coefficients.tolist(), features)
        ),
        model.intercept,
    )
    return 1 / (1 + exp(-log_odds))
