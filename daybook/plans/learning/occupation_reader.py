"""Predict the coded occupation from the free-text occupation field."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.text import fold_case_and_accents, normalize_text, words
from daybook.model.log import get_current_versions
from daybook.model.profiles import with_occupation
from daybook.plans.learning.roles import TRAINING, assign_dataset_role
from daybook.session import broadcast_if_small, checkpointed
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import USER_KEY


def occupation_from_text(spark: SparkSession, source: str) -> DataFrame:
    """Predict an occupation name for users who only filled in the text, and for held-out users.

    The model is a decision list. Within a region, each informative term maps to the most frequent
    occupation among its users. A text is classified by its strongest term, falling back to the
    region's majority class. Only one term is used because most of a long text describes places and
    colleagues rather than the job.
    """
    inputs = Inputs(spark, source)
    profiles = get_current_versions(inputs.versions("occupation_id", "occupation_text"))
    users = checkpointed(
        with_occupation(profiles.filter(F.trim("occupation_text") != ""), inputs)
        .withColumnRenamed("occupation_name", "stated_name")
        .select(
            *USER_KEY,
            assign_dataset_role("stated_name").alias("role"),
            "stated_name",
            "occupation_text"
        )
    )
    is_training = F.col("role") == TRAINING
    priors = _compute_class_priors(users.filter(is_training))
    rules = _learn_rules(users.filter(is_training), priors)
    majority_class = F.min_by("stated_name", F.struct(-F.col("n_named"), "stated_name"))
    fallbacks = broadcast_if_small(
        priors.groupBy("region").agg(majority_class.alias("usual"))
    )
    best_name = F.min_by(
        "name", F.when(F.isnotnull("name"), F.struct(-F.col("strength"), "name"))
    )
    return (
        _explode_terms(users.filter(~is_training))
        .join(rules, ["region", "term"], "left")
        .groupBy(*USER_KEY, "role", "stated_name")
        .agg(best_name.alias("name"))
        .join(fallbacks, "region", "left")
        .select(
            *USER_KEY,
            "role",
            "stated_name",
            F.coalesce("name", "usual").alias("predicted_name")
        )
    )


def _explode_terms(users: DataFrame) -> DataFrame:
    """Return one row per distinct hashed ``term`` in each user's text.

    Terms are the unigrams, the bigrams and the full text.
    """
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words", next_words, lambda left, right: F.concat_ws(" ", left, right)
    )
    terms = F.array_distinct(F.concat("words", bigrams, F.array("text")))
    return (
        users.withColumn(
            "text", fold_case_and_accents(normalize_text("occupation_text"))
        )
        .withColumn("words", words("text"))
        .withColumn("term", F.explode(terms))
        .select(*USER_KEY, "role", "stated_name", F.xxhash64("term").alias("term"))
    )


def _compute_class_priors(training_df: DataFrame) -> DataFrame:
    return broadcast_if_small(
        training_df.groupBy("region", "stated_name")
        .agg(F.count("*").alias("n_named"))
        .withColumn("n_region", F.sum("n_named").over(Window.partitionBy("region")))
    )


def _learn_rules(training_df: DataFrame, priors: DataFrame) -> DataFrame:
    """Return each region's informative terms with their most frequent ``name`` and ``strength``.

    Strength is the KL divergence of the term's class distribution from the region's prior, minus
    a penalty that prevents overfitting to terms with few users.
    """
    n, n_term = F.col("n"), F.sum("n")
    divergence = F.sum(
        n * F.log(n * F.col("n_region") / F.col("n_named"))
    ) / n_term - F.log(n_term)
    strength = F.round(divergence - F.log(F.max("n_region")) / n_term, 9)
    return broadcast_if_small(
        _explode_terms(training_df)
        .groupBy("region", "term", "stated_name")
        .agg(F.count("*").alias("n"))
        .join(priors, ["region", "stated_name"])
        .groupBy("term", "region")
        .agg(
            F.min_by("stated_name", F.struct(-n, "stated_name")).alias("name"),
            strength.alias("strength"),
        )
        .filter(F.col("strength") > 0)
    )
