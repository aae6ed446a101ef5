"""Map the free-text occupation field to canonical job titles.

Spelling variants are matched by normalising case, accents and punctuation. Abbreviations and
translations cannot be matched on text, so they are matched on the distribution of occupation codes
that their users select.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.text import fold_case_and_accents, normalize_text, words
from daybook.functions.values import null_if_placeholder
from daybook.model.profiles import with_occupation
from daybook.session import broadcast_if_small, checkpointed
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import USER_KEY

# Delimiters that separate a job title from a medical speciality, workplace or remark.
_PHRASE_DELIMITER_PATTERN = r"[,;:\"\t\r\n]|\.(\s|$)|\sat\s"
_OCCUPATION_KEY = ["region", "occupation_id"]
# A title is specific if its top code has at least this share of its users, and broad otherwise.
_SPECIFIC_TITLE_MIN_SHARE = 0.6
# A title's similarity to a candidate must exceed its similarity to the regional baseline (the code
# distribution over all users in its regions) by at least this margin.
_MARGIN = 0.1


def occupation_text_groups(
    spark: SparkSession,
    source: str,
    *,
    min_users: int = 2,
    min_similarity: float = 0.75,
    catch_all_names: Collection[str] = ("other",),
) -> DataFrame:
    """Return each distinct occupation text with its extracted job title and canonical title.

    ``n_users`` counts the users who ever entered the text. ``similarity`` (0 to 1) compares the
    occupation code distributions of the title and its canonical title. A title maps to itself if
    fewer than ``min_users`` users entered it with a code, if no candidate title reaches
    ``min_similarity``, or if its code distribution is too close to the regional baseline to be
    informative. Codes for occupations in ``catch_all_names`` are also uninformative and are ignored.
    """
    texts = _aggregate_texts_by_code(Inputs(spark, source), catch_all_names)
    titled_texts = checkpointed(_with_title(texts, min_users))
    canonical_titles = _find_canonical_titles(
        _compute_title_code_shares(titled_texts, min_users), min_similarity
    )
    return (
        titled_texts.groupBy("occupation_text", "title")
        .agg(F.sum("n").alias("n_users"))
        .join(broadcast_if_small(canonical_titles), "title", "left")
        .select(
            "occupation_text",
            "title",
            F.coalesce("leader", "title").alias("canonical_title"),
            "n_users",
            F.coalesce("similarity", F.lit(1.0)).alias("similarity"),
        )
    )


def _aggregate_texts_by_code(
    inputs: Inputs, catch_all_names: Collection[str]
) -> DataFrame:
    """Count users by text and the first code they used with it, and add its normalised phrases."""

    def normalize_phrase(phrase: Column) -> Column:
        return F.coalesce(
            F.nullif(F.array_join(words(phrase), " "), F.lit("")), F.trim(phrase)
        )

    is_catch_all = F.col("occupation_name").isin(list(catch_all_names))
    code = F.when(is_catch_all, None).otherwise(null_if_placeholder("occupation_id"))
    version_with_code = F.when(code.isNotNull(), F.col("version"))
    phrases = F.array_remove(
        F.transform(
            F.split(fold_case_and_accents("raw"), _PHRASE_DELIMITER_PATTERN),
            normalize_phrase,
        ),
        "",
    )
    return checkpointed(
        with_occupation(inputs.log, inputs)
        .groupBy(*USER_KEY, F.col("occupation_text").alias("raw"))
        .agg(
            F.min_by(code, version_with_code).alias("occupation_id"),
            F.min(version_with_code).alias("version"),
        )
        .groupBy(*USER_KEY, normalize_text("raw").alias("occupation_text"))
        .agg(
            F.min_by("occupation_id", "version").alias("occupation_id"),
            F.min("raw").alias("raw"),
        )
        .filter(F.col("raw").rlike(r"[^ \t\r\n]"))
        .groupBy("occupation_text", *_OCCUPATION_KEY)
        .agg(F.count("*").alias("n"), F.min("raw").alias("raw"))
        .select("occupation_text", *_OCCUPATION_KEY, "n", phrases.alias("phrases"))
    )


def _with_title(texts: DataFrame, min_users: int) -> DataFrame:
    """Add ``title``: the first phrase that users also enter on its own, or else the first phrase."""
    standalone_phrases = broadcast_if_small(
        texts.filter(F.size("phrases") == 1)
        .groupBy(F.xxhash64(F.col("phrases")[0]).alias("phrase_hash"))
        .agg((F.sum("n") >= min_users).alias("stands_alone"))
        .filter("stands_alone")
    )
    title = F.min_by("phrase", F.struct(F.isnull("stands_alone"), "place", "phrase"))
    titles = (
        texts.select(
            "occupation_text", F.posexplode_outer("phrases").alias("place", "phrase")
        )
        .join(standalone_phrases, F.xxhash64("phrase") == F.col("phrase_hash"), "left")
        .groupBy("occupation_text")
        .agg(F.coalesce(title, "occupation_text").alias("title"))
    )
    return texts.drop("phrases").join(titles, "occupation_text")


def _compute_title_code_shares(titled_texts: DataFrame, min_users: int) -> DataFrame:
    """Compute the ``share`` of each title's users in a region who selected each occupation code."""
    return checkpointed(
        titled_texts.filter(F.isnotnull("occupation_id"))
        .groupBy("title", *_OCCUPATION_KEY)
        .agg(F.sum("n").alias("n"))
        .withColumn("n_title", F.sum("n").over(Window.partitionBy("title")))
        .filter(F.col("n_title") >= min_users)
        .withColumn("n_region", F.sum("n").over(Window.partitionBy("title", "region")))
        .withColumn("share", F.col("n") / F.col("n_region"))
    )


def _find_canonical_titles(code_shares: DataFrame, min_similarity: float) -> DataFrame:
    """Match each title to its ``leader``, the candidate with the most similar code distribution.

    Each code has at most two candidates: its most frequent specific title and its most frequent
    broad title. Titles are compared only with candidates, not pairwise, so the cost is linear in
    the number of titles.
    """

    def most_frequent(title_col: str, count_col: str) -> Column:
        return F.min_by(title_col, F.struct(-F.col(count_col), title_col))

    code_usage = F.struct(
        "n",
        *_OCCUPATION_KEY,
        (F.col("share") >= _SPECIFIC_TITLE_MIN_SHARE).alias("is_specific"),
    )
    candidate_titles = (
        code_shares.groupBy("title", "n_title")
        .agg(F.max(code_usage).dropFields("n").alias("main_use"))
        .groupBy("main_use")
        .agg(most_frequent("title", "n_title").alias("title"))
    )
    candidate_shares = broadcast_if_small(
        code_shares.join(candidate_titles, "title", "left_semi").selectExpr(
            *_OCCUPATION_KEY,
            "title AS leader",
            "n_title AS n_leader",
            "share AS leader_share",
        )
    )
    baseline_shares = broadcast_if_small(
        code_shares.groupBy(*_OCCUPATION_KEY)
        .agg(F.sum("n").alias("n"))
        .select(
            *_OCCUPATION_KEY,
            F.expr("n / sum(n) OVER (PARTITION BY region) AS usual_share"),
        )
    )

    def similarity_to(share_col: str) -> Column:
        """Average the per-region Bhattacharyya coefficients, weighted by the title's user counts."""
        overlap = (
            F.sqrt(F.col("share") * F.col(share_col))
            * F.col("n_region")
            / F.col("n_title")
        )
        return F.round(F.sum(overlap), 9)

    baseline_similarity = code_shares.join(baseline_shares, _OCCUPATION_KEY).groupBy(
        "title"
    )
    baseline_similarity = baseline_similarity.agg(
        similarity_to("usual_share").alias("ordinariness")
    )
    matches = checkpointed(
        code_shares.join(candidate_shares, _OCCUPATION_KEY)
        .groupBy("title", "leader", "n_leader")
        .agg(similarity_to("leader_share").alias("similarity"))
        .filter(F.col("similarity") >= min_similarity)
        .join(baseline_similarity, "title")
        .filter(F.col("similarity") >= F.col("ordinariness") + _MARGIN)
    )
    # Drop candidates that match a more frequent candidate, so canonical mappings do not chain.
    retained_candidates = (
        matches.groupBy("title")
        .agg(most_frequent("leader", "n_leader").alias("leader"))
        .filter(F.col("leader") == F.col("title"))
    )
    best_match = F.max(F.struct("similarity", "n_leader", "leader")).alias("closest")
    return (
        matches.join(retained_candidates, "leader", "left_semi")
        .groupBy("title")
        .agg(best_match)
        .select("title", "closest.leader", "closest.similarity")
    )
