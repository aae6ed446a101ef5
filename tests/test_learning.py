"""Models outperform simple baselines on held-out users, without data leakage."""

from random import Random

import numpy as np
import pandas as pd
import pytest

from daybook.definitions import render_definition
from daybook.operators.kmeans import refine_clusters
from daybook.plans.learning.career_paths import STAGES, true_career_path_inference
from daybook.plans.learning.graduation import impute_graduation_year
from daybook.plans.learning.job_titles import occupation_text_groups
from daybook.plans.learning.occupation_reader import occupation_from_text
from daybook.plans.learning.physician_switch import predict_physician_switch
from daybook.plans.learning.segments import career_path_clusters
from tests.dirty_data import generate_dirty_tables
from tests.tables import OCCUPATIONS, row_multiset, day, query, version, write_tables

USER_KEY = ["region", "user_id"]
CURRENT_PROFILES_SQL = """(SELECT DISTINCT * FROM profile_versions
              QUALIFY version = max(version) OVER (PARTITION BY region, user_id))"""


def to_indexed_pandas(result, index=USER_KEY) -> pd.DataFrame:
    table = result.toArrow() if hasattr(result, "toArrow") else result
    return table.to_pandas().set_index(index, verify_integrity=True).sort_index()


def assert_roles(result: pd.DataFrame, labels: pd.Series) -> pd.Index:
    """Assert that the right users are marked missing or held out, and return the training users."""
    is_held_out = labels.index.get_level_values("user_id") % 5 == 0
    assert result.index[result.role == "missing"].equals(labels.index[labels.isna()])
    assert result.index[result.role == "held_out"].equals(
        labels.index[labels.notna() & is_held_out]
    )
    return labels.index.difference(result.index)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def query_year_end_students(source: str, year: int) -> pd.DataFrame:
    cutoff_filter = f"FILTER (year(updated_at) <= {year})"
    sql = f"""
        SELECT region, user_id, last(stage ORDER BY version) {cutoff_filter} AS stage,
            count(*) FILTER (year(updated_at) = {year + 1} AND profession = 'physician') > 0 AS did
        FROM profile_versions GROUP BY ALL
        HAVING last(profession ORDER BY version) {cutoff_filter} = 'student'"""
    return to_indexed_pandas(query(source, sql))


def test_switch_scores_beat_stage_only_baseline(spark, larger_sample_folder):
    result = to_indexed_pandas(predict_physician_switch(spark, larger_sample_folder))
    train, test = (
        query_year_end_students(larger_sample_folder, year) for year in (2019, 2020)
    )
    assert result.became_physician.equals(test.did) and result.score.between(0, 1).all()
    baseline = test.stage.map(train.groupby("stage").did.mean()).fillna(
        train.did.mean()
    )
    assert area_under_curve(result.score, test.did) > area_under_curve(
        baseline, test.did
    )


def test_switch_scores_ignore_versions_after_cutoff(spark, tmp_path):
    tables = generate_dirty_tables(seed=3)
    dated_rows = [row for row in tables["profile_versions"] if row["updated_at"]]
    pre_cutoff_rows = [row for row in dated_rows if row["updated_at"].year <= 2020]
    source = write_tables(tmp_path / "all", **tables)
    pre_cutoff_source = write_tables(
        tmp_path / "early", **{**tables, "profile_versions": pre_cutoff_rows}
    )
    result = to_indexed_pandas(predict_physician_switch(spark, source))
    pre_cutoff_result = to_indexed_pandas(
        predict_physician_switch(spark, pre_cutoff_source)
    )
    assert result.became_physician.equals(query_year_end_students(source, 2020).did)
    assert result.score.nunique() > 1
    pd.testing.assert_series_equal(result.score, pre_cutoff_result.score, rtol=1e-9)


def query_stated_years(source: str) -> pd.DataFrame:
    year_expr = (
        "if(graduation_year BETWEEN 2000 AND 2030, graduation_year, NULL) AS year"
    )
    return to_indexed_pandas(
        query(
            source,
            f"SELECT region, user_id, stage, {year_expr} FROM {CURRENT_PROFILES_SQL}",
        )
    )


def test_imputed_years_beat_stage_median_baseline(spark, larger_sample_folder):
    result = to_indexed_pandas(impute_graduation_year(spark, larger_sample_folder))
    users = query_stated_years(larger_sample_folder)
    train = users.loc[assert_roles(result, users.year)]
    held_out = users.loc[result.index[result.role == "held_out"]]
    medians = train.groupby("stage").year.median()
    baseline = held_out.stage.map(medians).fillna(train.year.median())
    mae = (result.predicted_year - held_out.year).abs().mean()
    assert mae < 0.8 * (baseline - held_out.year).abs().mean()


def test_imputed_years_have_no_target_leakage(spark, tmp_path, dirty_folder):
    result = to_indexed_pandas(impute_graduation_year(spark, dirty_folder))
    assert_roles(result, query_stated_years(dirty_folder).year)
    assert result.predicted_year.between(2000, 2030).all()
    tables = generate_dirty_tables(seed=1)
    for row in tables["profile_versions"]:
        has_prediction = (row["region"], row["user_id"]) in result.index
        if has_prediction and row.get("graduation_year") in range(2000, 2031):
            row["graduation_year"] = 2001
    perturbed_result = to_indexed_pandas(
        impute_graduation_year(spark, write_tables(tmp_path, **tables))
    )
    assert perturbed_result.predicted_year.equals(result.predicted_year)


def query_stated_names(source: str) -> pd.Series:
    sql = f"""SELECT c.region, user_id, name FROM {CURRENT_PROFILES_SQL} c
              LEFT JOIN occupations o ON o.region = c.region AND o.id = occupation_id
              WHERE trim(occupation_text, ' ') <> ''"""
    return to_indexed_pandas(query(source, sql))["name"]


def test_occupation_classifier_beats_majority_class_baseline(
    spark, larger_sample_folder
):
    result = to_indexed_pandas(occupation_from_text(spark, larger_sample_folder))
    names = query_stated_names(larger_sample_folder)
    majority_class = (
        names[assert_roles(result, names)]
        .groupby("region")
        .agg(lambda group: group.mode()[0])
    )
    held_out = result[result.role == "held_out"].reset_index()
    accuracy = (held_out.predicted_name == held_out.stated_name).mean()
    assert (
        accuracy
        > (held_out.region.map(majority_class) == held_out.stated_name).mean() + 0.2
    )


def test_predicted_names_come_from_same_region_training_labels(spark, dirty_folder):
    result = to_indexed_pandas(occupation_from_text(spark, dirty_folder))
    names = query_stated_names(dirty_folder)
    train_labels = names[assert_roles(result, names)].groupby("region").agg(set)
    for (region, _), name in result.predicted_name.items():
        assert name in train_labels.get(region, {None})


def test_occupation_classifier_uses_full_text_and_ignores_case(spark, tmp_path):
    train_examples = [("student", 0)] * 30 + [("own practice", 7)] * 10
    unlabeled_texts = [
        "  OWN Practice ",
        "filler " * 3000 + "practice",
        "never seen",
        "\t",
    ]
    versions = [
        version(user_id=5 * n + 1, occupation_text=text, occupation_id=code)
        for n, (text, code) in enumerate(
            train_examples + [(text, None) for text in unlabeled_texts]
        )
    ]
    versions.append(version(region="us", occupation_text="student"))
    source = write_tables(tmp_path, profile_versions=versions, occupations=OCCUPATIONS)
    predicted = to_indexed_pandas(
        occupation_from_text(spark, source)
    ).predicted_name.tolist()
    assert predicted == ["specialist", "specialist", "student", "student", None]


@pytest.mark.parametrize("folder", ["dirty_folder", "larger_sample_folder"])
def test_clusters_converge_and_beat_dominant_status_baseline(spark, request, folder):
    source = request.getfixturevalue(folder)
    result = to_indexed_pandas(career_path_clusters(spark, source), "user_id")
    spells = (
        query(source, render_definition("status_spells"))
        .to_pandas()
        .query("region == 'eu'")
    )
    days_by_status = spells.pivot_table(
        "n_days", "user_id", "status", aggfunc="sum", fill_value=0
    )
    vectors = days_by_status.div(days_by_status.sum(axis=1), axis=0)
    assert result.n_days.equals(days_by_status.sum(axis=1)) and set(
        result.cluster
    ) == set(range(6))

    def compute_sq_distances(assignments: pd.Series) -> pd.Series:
        return ((vectors - vectors.groupby(assignments).transform("mean")) ** 2).sum(
            axis=1
        )

    np.testing.assert_allclose(
        result.sq_distance, compute_sq_distances(result.cluster), atol=1e-12
    )
    centroids = vectors.groupby(result.cluster).mean().to_numpy()
    min_sq_distances = (
        ((vectors.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert (result.sq_distance <= min_sq_distances + 1e-12).mean() >= 0.99
    dominant_status = vectors.idxmax(axis=1)
    baseline = dominant_status.where(
        dominant_status.isin(dominant_status.value_counts().index[:5]), "rest"
    )
    assert result.sq_distance.sum() <= compute_sq_distances(baseline).sum()


@pytest.mark.parametrize(("n_different", "n_clusters"), [(1, 1), (3, 3), (20, 6)])
def test_cluster_count_is_min_of_k_and_distinct_vectors(
    spark, tmp_path, n_different, n_clusters
):
    versions = []
    for user_id in range(40):
        switch_date = f"2021-12-{user_id % n_different + 1:02}"
        versions.append(version(user_id=user_id))
        versions.append(
            version(2, switch_date, user_id=user_id, profession="physician")
        )
    result = career_path_clusters(
        spark, write_tables(tmp_path, profile_versions=versions)
    )
    assert len(row_multiset(result.select("cluster"))) == n_clusters
    assert (
        len(row_multiset(result.selectExpr("cluster", f"user_id % {n_different}")))
        == n_different
    )


def test_refine_clusters_raises_if_not_converged(spark):
    points_df = spark.range(50).selectExpr(
        "array(double(id)) AS vector", "bigint(id > 0) AS cluster"
    )
    with pytest.raises(RuntimeError, match="not settled"):
        refine_clusters(points_df, dimensions=1, k=2, max_steps=2)


def simulate_career(rng: Random, user_id: int, graduation_year: int) -> list[dict]:
    """Generate a version every six months. Exam and graduation years are often null or wrong."""
    exam_year, stated_year = (
        rng.choice([true_year] * 6 + [None] * 3 + [true_year + rng.choice([-5, 5])])
        for true_year in (graduation_year - 1, graduation_year)
    )
    stages = ["preclinical", "clinical", "final year", "residency", "practice"]
    base_fields = {
        "user_id": user_id,
        "exam_id": exam_year,
        "graduation_year": stated_year,
    }
    rows = []
    for version_no, month in enumerate(
        range(2017 * 12 + rng.randrange(12), 2022 * 12, 6), start=1
    ):
        stage_index = sum(
            month >= graduation_year * 12 + 6 + offset for offset in (-54, -18, 0, 72)
        )
        stage_fields = {
            "stage": stages[stage_index],
            "profession": "student" if stage_index < 3 else "physician",
        }
        rows.append(
            version(
                version_no,
                f"{month // 12}-{month % 12 + 1:02}-10",
                **base_fields,
                **stage_fields,
            )
        )
    return rows


def test_career_inference_handles_missing_and_conflicting_dates(spark, tmp_path):
    rng = Random(4)
    true_years = pd.Series([rng.randrange(2018, 2023) for _ in range(400)])
    versions = [
        row
        for id_, year in true_years.items()
        for row in simulate_career(rng, id_, year)
    ]
    versions += [
        version(user_id=900, profession="nurse"),
        version(region="xx", user_id=901),
    ]
    exams = [
        {"region": "eu", "id": y, "year": str(y), "month": "1"}
        for y in range(2010, 2030)
    ]
    source = write_tables(tmp_path, profile_versions=versions, exams=exams)
    stages = to_indexed_pandas(
        true_career_path_inference(spark, source), ["user_id", "stage_no"]
    )
    assert stages.stage.loc[[900, 901]].tolist() == ["other", "unknown"]

    residency = stages[stages.stage == "residency"].droplevel("stage_no")
    assert (pd.to_datetime(residency.start_date).dt.year == true_years).mean() > 0.95
    next_start = pd.to_datetime(stages.start_date).groupby("user_id").shift(-1)
    assert (next_start - pd.Timedelta(days=1)).equals(pd.to_datetime(stages.end_date))


def test_career_inference_uses_programme_length_and_stated_stages(spark, tmp_path):
    def make_student(
        user_id: int, country: str, *updates: tuple[str, str]
    ) -> list[dict]:
        fields = {
            "region": "us",
            "profession_country_id": country,
            "graduation_year": 2022,
        }
        updates = enumerate(updates or [("2020-01-01", None)], start=1)
        return [
            version(n, updated, user_id=user_id, stage=stage, **fields)
            for n, (updated, stage) in updates
        ]

    versions = [
        *make_student(1, "US"),
        *make_student(2, "GD"),
        *make_student(3, "IN"),
        *make_student(
            4, "US", ("2021-01-10", "preclinical"), ("2021-02-01", "clinical")
        ),
        *make_student(5, "US", ("2021-12-01", "preclinical")),
        *make_student(6, "US", ("2017-09-05", "preclinical")),
        version(1, "2020-05-20", user_id=7, profession="physician", occupation_id=3),
    ]
    source = write_tables(tmp_path, profile_versions=versions, occupations=OCCUPATIONS)
    starts = to_indexed_pandas(
        true_career_path_inference(spark, source), ["stage", "user_id"]
    ).start_date
    study_starts = starts["preclinical"]
    assert [
        starts["residency"][user].year - study_starts[user].year for user in (1, 2, 3)
    ] == [4, 5, 6]
    # A late stage change moves the stage boundary; a stale value that was never updated does not.
    assert starts["clinical"][4] == day("2021-01-11")
    assert starts["clinical"][5] == starts["clinical"][1] == day("2020-07-01")
    assert (study_starts[6], starts["residency"][7]) == (
        day("2017-09-05"),
        day("2018-05-01"),
    )


def test_latest_versions_map_to_one_stage_and_mostly_match_stated_stage(
    spark, larger_sample_folder
):
    stages = true_career_path_inference(spark, larger_sample_folder).toPandas()
    sql = f"""SELECT region, user_id, stage AS stated, updated_at::DATE::TIMESTAMP AS saved
              FROM {CURRENT_PROFILES_SQL}"""
    latest_versions = query(larger_sample_folder, sql).to_pandas().dropna()
    joined = latest_versions.merge(stages)
    start = pd.to_datetime(joined.start_date)
    end = pd.to_datetime(joined.end_date)
    matched = joined[~(joined.saved < start) & ~(joined.saved > end)]
    assert len(matched) == len(latest_versions)
    medical = matched[(matched.stage != "other") & matched.stated.isin(STAGES)]
    assert (medical.stage == medical.stated).groupby(medical.stated).mean().min() > 0.7


def test_every_user_in_dirty_log_gets_career_with_ordered_dates(spark, dirty_folder):
    stages = to_indexed_pandas(
        true_career_path_inference(spark, dirty_folder), [*USER_KEY, "stage_no"]
    )
    assert (
        stages.index.droplevel("stage_no")
        .unique()
        .equals(query_stated_years(dirty_folder).index)
    )
    closed_stages = stages.dropna()
    assert (closed_stages.start_date <= closed_stages.end_date).all()
    assert closed_stages.eval(
        "graduation_earliest <= graduation_date <= graduation_latest"
    ).all()


def test_titles_are_grouped_by_spelling_and_occupation_codes(spark, tmp_path):
    residency_codes = [1, 2, 3, 4]
    codes_by_text = {
        "medical student": [0] * 12,
        " Medical  STUDENT ": [0],
        "med student, surgery at North Clinic": [0] * 3,
        "étudiante": [0] * 2,
        "e\N{COMBINING ACUTE ACCENT}tudiante": [None],
        "医学生": [0] * 5 + [1],
        "long remark, " * 500 + "medical student": [None],
        "resident": residency_codes * 4,
        "Ärztin in Weiterbildung": residency_codes * 2 + [4],
        "first year": [1] * 6,
        "intern": [1] * 3,
        "astronaut": [0],
        " \t": [0],
    }
    pairs = [(text, code) for text, codes in codes_by_text.items() for code in codes]
    versions = [
        version(version_no, user_id=user_id, occupation_text=text, occupation_id=code)
        for user_id, (text, code) in enumerate(pairs)
        for version_no in (1, 2, 2)
    ]
    result = occupation_text_groups(
        spark, write_tables(tmp_path, profile_versions=versions)
    )
    groups = to_indexed_pandas(result, "occupation_text").groupby("canonical_title")
    assert groups.title.agg(set).to_dict() == {
        "medical student": {"medical student", "med student", "etudiante", "医学生"},
        "resident": {"resident", "arztin in weiterbildung"},
        "first year": {"first year", "intern"},
        "astronaut": {"astronaut"},
    }
    assert groups.n_users.sum()["medical student"] == 26


def test_uninformative_codes_do_not_merge_titles(spark, tmp_path):
    background_codes = [0, 0, 0, 7] * 2
    other_codes = [99] * 5
    codes_by_text = {
        "student": [0] * 30,
        "pupil": [0] * 4,
        "consultant": [7] * 10,
        "boss": [7] * 3,
    }
    codes_by_text |= {"on leave": other_codes, "researcher": other_codes}
    codes_by_text |= {"-": background_codes, "hi": background_codes}
    pairs = [(text, code) for text, codes in codes_by_text.items() for code in codes]
    source = write_tables(
        tmp_path,
        profile_versions=[
            version(user_id=user_id, occupation_text=text, occupation_id=code)
            for user_id, (text, code) in enumerate(pairs)
        ],
        occupations=[*OCCUPATIONS, {"region": "eu", "id": 99, "name": "other"}],
    )
    merged_df = occupation_text_groups(spark, source).where("title != canonical_title")
    assert dict(merged_df.select("title", "canonical_title").collect()) == {
        "pupil": "student",
        "boss": "consultant",
    }


def test_every_text_in_dirty_log_maps_to_one_group(spark, dirty_folder):
    result = to_indexed_pandas(
        occupation_text_groups(spark, dirty_folder), "occupation_text"
    )
    texts = query(dirty_folder, render_definition("exact_occupation_text_counts"))[
        "normalised_text"
    ]
    assert result.index.tolist() == sorted(texts.to_pylist())
    assert result.notna().all(axis=None)
