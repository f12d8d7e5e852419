"""Propensity model for the probability that a user applies after first clicking on a post."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, isnull, lit, log

from feedloom.feed.interactions import drop_nulls, is_apply, is_click, label_counts
from feedloom.functions.times import DAY
from feedloom.operators.joins import lookup_join, with_follow_up_flag
from feedloom.operators.sequences import Sequences, running_sum
from feedloom.sources.scratch import materialize, create_scratch_folder

_USER_POST_KEYS = ("user_id", "post_id")

# Smoothing prior: at this many clicks, a user's or post's rate and the base rate have equal weight.
_PRIOR_CLICKS = 40
_NUM_HASHED_FEATURES = 512


def predict_apply_propensity(
    interactions: DataFrame, posts: DataFrame, predict_from: int, horizon: int = DAY
) -> DataFrame:
    """Predict the apply probability of each first click since ``predict_from`` (epoch seconds).

    A logistic regression is trained on first clicks whose outcome was known before
    ``predict_from``. Features are the post's category, city, wage and tags, and the user's and
    post's apply rates strictly before the click, so no future data leaks into ``probability``.
    The ``applied`` label records whether the user applied within ``horizon`` seconds.
    """
    events = materialize(
        drop_nulls(interactions, *_USER_POST_KEYS, "event_time").select(
            *_USER_POST_KEYS, "event_time", "click_or_apply"
        )
    )
    past_counts = (
        events.where(col("event_time") < predict_from).agg(*label_counts()).first()
    )
    base_rate = (past_counts.applies + 1) / (past_counts.clicks + 2)

    examples = (
        events.where(is_click())
        .groupBy(*_USER_POST_KEYS)
        .agg(F.min("event_time").alias("event_time"))
    )
    for key in _USER_POST_KEYS:
        examples = _with_historical_apply_rate(examples, events, key, base_rate)
    examples = with_follow_up_flag(
        examples, events.where(is_apply()), _USER_POST_KEYS, horizon, "applied"
    )
    post_attributes = posts.select("post_id", "category", "city", "hourly_wage", "tags")
    examples = _with_features(
        materialize(lookup_join(examples, post_attributes, ["post_id"], "left"))
    )

    training = examples.where(col("event_time") < predict_from - horizon)
    scored = _fit_and_predict(
        training, examples.where(col("event_time") >= predict_from)
    )
    return scored.select(
        *_USER_POST_KEYS,
        col("event_time").alias("click_time"),
        "applied",
        "probability",
    )


def _with_historical_apply_rate(
    examples: DataFrame, events: DataFrame, key: str, base_rate: float
) -> DataFrame:
    """Add the log lift of the key's smoothed, point-in-time apply rate over ``base_rate``."""
    per_second = events.groupBy(key, "event_time").agg(
        *label_counts(), lit(True).alias("is_past")
    )
    query_rows = examples.selectExpr(
        "*", "0L AS clicks", "0L AS applies", "false AS is_past"
    )
    combined = query_rows.unionByName(per_second, allowMissingColumns=True)
    # Examples sort first within a second, so events from that second cannot leak into them.
    timeline = Sequences.of(combined, [key], ["event_time", "is_past"])
    cumulative = timeline.add(
        clicked=running_sum("clicks"), converted=running_sum("applies")
    ).rows
    lift = (col("converted") / base_rate + _PRIOR_CLICKS) / (
        col("clicked") + _PRIOR_CLICKS
    )
    return cumulative.where("NOT is_past").select(
        *examples.columns, log(lift).alias(f"{key}_lift")
    )


def _with_features(examples: DataFrame) -> DataFrame:
    inputs = examples.withColumns(
        {
            "label": col("applied").cast("double"),
            "log_wage": log("hourly_wage"),
            "no_wage": isnull(log("hourly_wage")),
            "tags": expr("coalesce(array_distinct(array_compact(tags)), array())"),
        }
    )
    scalar_columns = [
        "user_id_lift",
        "post_id_lift",
        "log_wage",
        "no_wage",
        "category",
        "city",
    ]
    for stage in (
        FeatureHasher(
            inputCols=scalar_columns,
            outputCol="plain",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        HashingTF(
            inputCol="tags", outputCol="tagged", numFeatures=_NUM_HASHED_FEATURES
        ),
        VectorAssembler(inputCols=["plain", "tagged"], outputCol="features"),
    ):
        inputs = stage.transform(inputs)
    return inputs


def _fit_and_predict(training: DataFrame, examples: DataFrame) -> DataFrame:
    num_rows, num_positives = training.agg(count("*"), count_if("applied")).first()
    if num_positives in (0, num_rows):
        return examples.withColumn(
            "probability", lit((num_positives + 1) / (num_rows + 2))
        )
    # Regularization acts as a fixed prior, so its strength decreases as the training set grows.
    estimator = LogisticRegression(regParam=100 / num_rows, maxIter=30, tol=1e-5)
    # Save and reload: a newly fitted model references its session, which is not always serializable.
    path = f"{create_scratch_folder(training.sparkSession, 'propensity')}/model"
    estimator.fit(training).save(path)
    scored = LogisticRegressionModel.load(path).transform(examples)
    return scored.withColumn("probability", vector_to_array("probability")[1])


def evaluate_predictions(predictions: DataFrame) -> dict:
    """Return the example count, apply rate, mean predicted probability and ROC AUC."""
    labelled = predictions.withColumn("label", col("applied").cast("double"))
    metrics = labelled.agg(
        count("*").alias("cases"),
        avg("label").alias("applied_share"),
        avg("probability").alias("mean_probability"),
    ).first()
    has_both_classes = metrics.cases and 0 < metrics.applied_share < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return {
        **metrics.asDict(),
        "roc_area": evaluator.evaluate(labelled) if has_both_classes else None,
    }
