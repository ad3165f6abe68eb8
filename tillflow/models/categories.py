"""Product category prediction from product names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.text import empty_as_null, words
from tillflow.operators.skew import salted_lookup
from tillflow.scratch import materialize
from tillflow.session import shuffle_tasks_for_rows

# Pseudocount added to each word's total frequency to downweight rare words.
_SMOOTHING = 2


def predict_categories(products: DataFrame) -> DataFrame:
    """Each product's `category` (null if empty) and the `predicted_category` that its name suggests.

    Every word of a name votes for each category with the squared share of the other labelled products
    with that word that are in it, so telling words outvote common ones. The product's own label is
    taken out of all counts, which makes this exact leave-one-out prediction: a disagreement is
    evidence of a wrong label. A name without any vote gets the category of most other products.
    """
    tokenized = materialize(
        products.select(
            "product_id",
            empty_as_null("category").alias("category"),
            F.array_distinct(words("product_name")).alias("words"),
        )
    )
    product_words = tokenized.select(
        "product_id", "category", F.explode("words").alias("word")
    )
    word_counts = (
        product_words.filter("category IS NOT NULL")
        .groupBy("word", F.col("category").alias("candidate"))
        .agg(F.count("*").alias("in_candidate"))
        .withColumn("in_any", F.sum("in_candidate").over(Window.partitionBy("word")))
    )
    support = F.expr("in_candidate - int(category <=> candidate)")
    share = support / F.expr(f"in_any - int(category IS NOT NULL) + {_SMOOTHING}")
    votes_by_word = product_words.groupBy("word").agg(
        (F.count("*") * F.count_distinct("category")).alias("votes")
    )
    num_partitions = shuffle_tasks_for_rows(
        products.sparkSession,
        votes_by_word.selectExpr("zeroifnull(sum(votes))").first()[0],
    )
    predictions = (
        salted_lookup(product_words, word_counts, "word", "inner")
        .filter(support > 0)
        # Integer sums are order-independent, which keeps tie-breaking deterministic.
        .select(
            "product_id",
            "candidate",
            (share * share * 1e12).cast("bigint").alias("votes"),
        )
        # Shuffle first: a word's votes all go to different products, so map-side aggregation would only waste memory.
        .repartition(num_partitions, "product_id")
        .groupBy("product_id", "candidate")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("product_id")
        .agg(
            F.expr("min_by(candidate, struct(-votes, candidate)) AS predicted_category")
        )
    )
    classified = tokenized.select("product_id", "category").join(
        predictions, "product_id", "left"
    )
    return classified.withColumn(
        "predicted_category",
        F.coalesce("predicted_category", _leave_one_out_majority(tokenized)),
    )


def _leave_one_out_majority(named: DataFrame) -> Column:
    """Return the most frequent category excluding each product's own label. Only the top two can qualify."""
    top_categories = (
        named.dropna(subset="category")
        .groupBy("category")
        .count()
        .orderBy(F.desc("count"), "category")
        .take(2)
    )
    candidates = [
        F.struct(
            (F.col("category").eqNullSafe(name).cast("int") - count).alias("lack"),
            F.lit(name).alias("name"),
        )
        for name, count in top_categories
    ]
    null_candidate = F.expr("struct(0 AS lack, string(NULL) AS name)")
    return F.array_min(F.array(null_candidate, *candidates))["name"]
