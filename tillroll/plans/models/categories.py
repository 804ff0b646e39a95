"""Naive Bayes classifier that predicts a product's category from its name and description."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    struct,
)

from tillroll.functions.text import normalize_text
from tillroll.operators.lookup import join_lookup
from tillroll.operators.many_to_many import join_many_to_many
from tillroll.operators.picking import first_per_key
from tillroll.sources.lake import Lake
from tillroll.workspace import materialise

HOLDOUT_MODULUS = 5
SMOOTHING = 0.01

_WORDS = r"""
    regexp_extract_all(lower(concat_ws(' ', product_name, product_description)), r'\p{L}+', 0)
"""


def train_category_classifier(training_set: DataFrame) -> DataFrame:
    """Count each ``word`` per ``label``; the row with a null word holds the label's product count.

    The model is a regular DataFrame, so it scales to any number of labels and words.
    """
    words = explode(expr(f"array_append({_WORDS}, NULL)")).alias("word")
    return training_set.select("label", words).groupBy("label", "word").count()


def predict_categories(model: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``predicted_category`` using a persisted model. Product IDs must be unique.

    Predicts the most likely label among those that share a word with the product, falling back to
    the most frequent label.
    """
    word_counts = model.filter("word IS NOT NULL")
    vocabulary = materialise(word_counts.select("word").distinct())
    label_stats = materialise(
        model.groupBy("label").agg(
            expr("ln(sum(nvl2(word, 0, count))) AS prior"),
            expr(
                f"sum(nvl2(word, count, 0)) / {SMOOTHING}D + {vocabulary.count()} AS size"
            ),
        )
    )
    fallback_label = label_stats.agg(
        min_by("label", struct(-col("prior"), "label"))
    ).first()[0]

    tokens = products.selectExpr("product_id", f"explode({_WORDS}) AS word")
    tokens = tokens.groupBy("product_id", "word").agg(count("*").alias("uses"))
    known_tokens = materialise(join_lookup(tokens, vocabulary, ["word"], "left_semi"))
    # Each word lowers a label's log-likelihood by ln(size), partly offset by a gain if the word
    # occurred with that label in training.
    gains = (
        join_many_to_many(known_tokens, word_counts, ["word"])
        .groupBy("product_id", "label")
        .agg(
            expr(f"sum(bigint(1e6 * uses * log1p(count / {SMOOTHING}D))) / 1e6 AS gain")
        )
        .join(
            known_tokens.groupBy("product_id").agg(F.sum("uses").alias("words")),
            "product_id",
        )
    )
    sort_key = struct(expr("words * ln(size) - gain - prior"), "label")
    predictions = join_lookup(gains, label_stats, ["label"]).groupBy("product_id")
    predictions = predictions.agg(min_by("label", sort_key).alias("predicted_category"))
    category = coalesce("predicted_category", lit(fallback_label))
    return products.join(predictions, "product_id", "left").withColumn(
        "predicted_category", category
    )


def product_category_fill(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on names and descriptions, and predict a category for every product.

    Labelled products whose ID is divisible by five form the holdout set. Writes the model to
    ``category_model`` and its holdout accuracy to ``category_accuracy``.
    """
    lake = Lake.for_output(spark, output, "product_category_fill")
    flat_sales = (
        Lake(spark, source).read("flat_sales").dropna(subset=["sale_product_id"])
    )
    text_cols = ["product_name", "product_description"]
    product_texts = (
        first_per_key(
            flat_sales, ["sale_product_id"], "row_id", ["product_category", *text_cols]
        )
        .select(
            col("sale_product_id").alias("product_id"),
            normalize_text("product_category"),
            *text_cols,
        )
        .toDF("product_id", "label", *text_cols)
        .withColumn(
            "held_out",
            expr(f"label IS NOT NULL AND product_id % {HOLDOUT_MODULUS} = 0"),
        )
    )
    products = materialise(product_texts)
    training_set = products.filter("label IS NOT NULL AND NOT held_out")
    model = lake.replace("category_model", train_category_classifier(training_set))
    predictions = predict_categories(model, products)
    saved_predictions = lake.replace("product_categories", predictions.drop(*text_cols))
    accuracy = saved_predictions.filter("held_out").selectExpr(
        "count(*) AS held_out_products",
        "avg(int(predicted_category = label)) AS accuracy",
    )
    lake.replace("category_accuracy", accuracy)
    return saved_predictions
