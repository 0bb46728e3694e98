"""Evaluate the models on held-out data."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from studymart.learning import jobs
from studymart.learning.embedding import (
    DIMENSIONS,
    MAX_GROUP_LINKS,
    SMOOTHING_STEPS,
    embed_items,
)
from studymart.learning.intervention_types import predict_intervention_types
from studymart.learning.outcomes import (
    predict_durations,
    predict_early_stop_risks,
    build_context_features,
)
from studymart.learning.site_choices import suggest_sites
from studymart.learning.therapeutic_areas import AREA_COUNT, assign_therapeutic_areas
from studymart.marts.star import read_current
from studymart.model.tables import (
    CONDITIONS,
    INTERVENTIONS,
    SITES,
    SPONSORS,
    STUDIES,
    STUDY_CONDITIONS,
    STUDY_INTERVENTIONS,
    STUDY_SITES,
    STUDY_SPONSORS,
)
from tests import brute_force
from tests.support import measure_io_bytes, create_df, links, staged, values


@pytest.fixture
def large(sample_data):
    return str(sample_data / "sf0.1")


def reported(predictions_df) -> float:
    return predictions_df.schema[-1].metadata["test_value"]


class TestSupervised:
    def test_early_stop_model_meets_auc_threshold(self, spark, large):
        predictions_df = jobs.predict_early_stop(spark, large)
        test_rows = values(predictions_df.filter("split = 'test'"), "label", "risk")
        stopped_risks, completed_risks = (
            [risk for label, risk in test_rows if label == target] for target in (1, 0)
        )
        auc = statistics.fmean(
            (a > b) + (a == b) / 2 for a in stopped_risks for b in completed_risks
        )
        assert auc >= 0.75
        assert reported(predictions_df) == pytest.approx(auc, abs=0.005)

    def test_duration_model_outperforms_median_baseline(self, spark, large):
        predictions_df = jobs.predict_study_duration(spark, large)
        median = statistics.median(
            values(predictions_df.filter("split = 'train'"), "actual_months")
        )
        test_rows = values(
            predictions_df.filter("split = 'test'"), "actual_months", "predicted_months"
        )
        mae = statistics.fmean(
            abs(actual - predicted) for actual, predicted in test_rows
        )
        assert mae <= 0.8 * statistics.fmean(
            abs(actual - median) for actual, _ in test_rows
        )
        assert reported(predictions_df) == pytest.approx(mae)

    def test_duration_model_distinguishes_large_enrollments(self, spark):
        base_row = {"overall_status": "COMPLETED", "start_date": "2020-01"}
        rows = (
            {
                "study_key": f"f{power}",
                "enrollment_count": 10**power,
                "completion_date": f"202{power}-01",
                **base_row,
            }
            for power in range(1, 8)
        )
        context_df = build_context_features(
            *(staged(spark, table) for table in (SPONSORS, STUDY_SPONSORS, STUDY_SITES))
        )
        predictions_df = predict_durations(
            staged(spark, STUDIES, *rows), context_df
        ).rows
        estimates = dict(values(predictions_df, "study_key", "predicted_months"))
        assert estimates["f4"] < estimates["f5"] < estimates["f6"] < estimates["f7"]

    def test_intervention_type_model_meets_accuracy_threshold(self, spark, large):
        predictions_df = jobs.fill_intervention_type(spark, large)
        accuracy = statistics.fmean(
            values(
                predictions_df.filter("split = 'test'"),
                "predicted_type = intervention_type",
            )
        )
        assert accuracy >= 0.85
        assert reported(predictions_df) == pytest.approx(accuracy)

    def test_risk_scores_ignore_test_labels_and_target_leakage_columns(
        self, spark, data_folders
    ):
        studies_df, *context_dfs = read_current(
            spark,
            data_folders["sample"],
            STUDIES,
            SPONSORS,
            STUDY_SPONSORS,
            STUDY_SITES,
        )
        perturbed_df = studies_df.withColumns(
            {
                "overall_status": F.expr(
                    "if(study_key < '4', 'TERMINATED', overall_status)"
                ),
                "enrollment_count": F.lit(0),
                **dict.fromkeys(
                    ["why_stopped", "start_date", "completion_date", "enrollment_type"],
                    F.lit(""),
                ),
            }
        )
        before, after = (
            dict(
                values(
                    predict_early_stop_risks(
                        df, build_context_features(*context_dfs)
                    ).rows,
                    "study_key",
                    "risk",
                )
            )
            for df in (studies_df, perturbed_df)
        )
        assert after == pytest.approx(before, abs=1e-9)

    @pytest.mark.parametrize("key", ["f-trains", "0-is-held-out"])
    def test_scores_all_rows_with_at_most_one_training_label(self, spark, key):
        completed_study = {
            "study_key": key,
            "overall_status": "COMPLETED",
            "start_date": "2020-01",
            "completion_date": "2020-07",
        }
        studies_df = staged(spark, STUDIES, completed_study, {"study_key": "blank"})
        context_df = build_context_features(
            *(staged(spark, table) for table in (SPONSORS, STUDY_SPONSORS, STUDY_SITES))
        )
        assert values(
            predict_early_stop_risks(studies_df, context_df).rows,
            "risk BETWEEN 0 AND 1",
        ) == [True, True]
        assert values(
            predict_durations(studies_df, context_df).rows,
            "predicted_months BETWEEN 1 AND 240",
        ) == [True, True]

        interventions_df = staged(
            spark, INTERVENTIONS, (key, "DRUG", "Aspirin"), ("blank", "", "?")
        )
        assert (
            values(predict_intervention_types(interventions_df).rows, "predicted_type")
            == ["DRUG" if key[0] == "f" else None] * 2
        )


class TestSiteSuggestions:
    def test_candidate_pruning_matches_exhaustive_scoring(self, spark):
        rng = random.Random(3)
        city_by_site = {
            f"{i:03d}": f"town{rng.randrange(5)}" for i in rng.sample(range(1000), 40)
        }
        sizes = [39, 0, *range(1, 12)]
        sites_by_sponsor = {
            f"sponsor{i}": rng.sample(sorted(city_by_site), size)
            for i, size in enumerate(sizes)
        }
        suggestions_df = suggest_sites(
            links(
                spark,
                STUDY_SPONSORS,
                [(sponsor, sponsor, True, False) for sponsor in sites_by_sponsor],
            ),
            links(
                spark,
                STUDY_SITES,
                [
                    (key, site)
                    for key, used_sites in sites_by_sponsor.items()
                    for site in [*used_sites, "unknown"]
                ],
            ),
            staged(
                spark,
                SITES,
                *((site, None, city) for site, city in city_by_site.items()),
            ),
            count=3,
        )

        sponsor_counts = Counter(
            site for used_sites in sites_by_sponsor.values() for site in used_sites
        )
        city_weights = {
            city: sum(
                sponsor_counts[site] ** 0.5
                for site in sponsor_counts
                if city_by_site[site] == city
            )
            for city in city_by_site.values()
        }
        expected = []
        for sponsor, used_sites in sorted(sites_by_sponsor.items()):
            city_shares = Counter(
                {
                    city: (n - 0.75) / len(used_sites) / 2
                    for city, n in Counter(map(city_by_site.get, used_sites)).items()
                }
            )
            scores = {
                site: city_shares[city_by_site[site]]
                * count**0.5
                / city_weights[city_by_site[site]]
                + (1 - city_shares.total()) * count / sponsor_counts.total()
                for site, count in sponsor_counts.items()
                if site not in used_sites
            }
            top_sites = sorted(scores, key=lambda site: (-scores[site], site))[:3]
            expected += [
                (sponsor, rank, site, pytest.approx(scores[site]))
                for rank, site in enumerate(top_sites, 1)
            ]
        assert (
            values(suggestions_df, "sponsor_key", "place", "site_key", "score")
            == expected
        )

    def test_outperforms_popularity_baseline_on_held_out_studies(self, spark, large):
        study_sponsors_df, study_sites_df, sites_df = read_current(
            spark, large, STUDY_SPONSORS, STUDY_SITES, SITES
        )
        is_test = F.col("study_key") < "4"
        test_df = study_sponsors_df.filter("is_lead").join(
            study_sites_df.filter(is_test), "study_key"
        )

        def count_hits(local_share: float) -> int:
            suggestions_df = suggest_sites(
                study_sponsors_df,
                study_sites_df.filter(~is_test),
                sites_df,
                local_share=local_share,
            )
            return suggestions_df.join(
                test_df, ["sponsor_key", "site_key"], "left_semi"
            ).count()

        assert count_hits(0.5) > 1.2 * count_hits(0.0)


class TestTherapeuticAreas:
    def test_recovers_synthetic_clusters_from_shared_interventions(self, spark):
        rng = random.Random(5)
        areas = [[f"{area}{i}" for i in range(6)] for area in ("heart", "lung", "skin")]
        condition_links = [("lonely study", "lonely")]
        intervention_links = []
        for study in map(str, range(300)):
            area = rng.choice(areas)
            condition_links.append((study, rng.choice(area)))
            intervention_links += [
                (study, f"drug for {rng.choice(area)}"),
                *[(study, "placebo")] * (rng.random() < 0.2),
            ]
        condition_keys = [*sum(areas, []), "lonely", "unused"]
        assignments_df = assign_therapeutic_areas(
            staged(spark, CONDITIONS, *zip(condition_keys, condition_keys)),
            links(spark, STUDY_CONDITIONS, condition_links),
            links(spark, STUDY_INTERVENTIONS, intervention_links),
            area_count=3,
        )
        clusters = brute_force.group_by_label(
            values(assignments_df, "condition_key", "area_key")
        )
        assert clusters == set(map(frozenset, [*areas, ["lonely"], ["unused"]]))

    def test_area_agreement_exceeds_chance_on_held_out_studies(self, spark, large):
        conditions_df, condition_links_df, intervention_links_df = read_current(
            spark, large, CONDITIONS, STUDY_CONDITIONS, STUDY_INTERVENTIONS
        )
        is_test = F.col("study_key") < "3"
        assignments_df = assign_therapeutic_areas(
            conditions_df,
            condition_links_df.filter(~is_test),
            intervention_links_df.filter(~is_test),
        )
        assert (
            assignments_df.filter("area_conditions > 1")
            .select("area_key")
            .distinct()
            .count()
            <= AREA_COUNT
        )
        areas_by_study = defaultdict(list)
        test_df = (
            condition_links_df.filter(is_test)
            .select("study_key", "condition_key")
            .distinct()
        )
        for study, area in values(
            test_df.join(assignments_df, "condition_key"), "study_key", "area_key"
        ):
            areas_by_study[study].append(area)

        agreement = statistics.fmean(
            a == b
            for areas in areas_by_study.values()
            for a, b in combinations(areas, 2)
        )
        area_counts = Counter(
            area for areas in areas_by_study.values() for area in areas
        )
        chance_agreement = sum(
            (count / area_counts.total()) ** 2 for count in area_counts.values()
        )
        assert agreement > 5 * chance_agreement

    def test_io_per_link_per_step_is_less_than_one_vector(
        self, spark, configure, tmp_path
    ):
        configure(
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )
        rng = random.Random(7)
        areas = [[f"{area}-{i}" for i in range(8)] for area in range(40)]
        condition_links, intervention_links = [], []
        for study in map(str, range(5_000)):
            area = rng.choice(areas)
            condition_links += [(study, condition) for condition in rng.sample(area, 2)]
            intervention_links.append((study, f"drug for {rng.choice(area)}"))
        input_dfs = (
            staged(spark, CONDITIONS, *((key, key) for area in areas for key in area)),
            links(spark, STUDY_CONDITIONS, condition_links),
            links(spark, STUDY_INTERVENTIONS, intervention_links),
        )
        io_bytes = measure_io_bytes(
            spark, tmp_path, lambda: assign_therapeutic_areas(*input_dfs).collect()
        )
        assert (
            0
            < io_bytes / len(condition_links + intervention_links) / SMOOTHING_STEPS
            < 8 * DIMENSIONS
        )

    @pytest.mark.parametrize("max_group_links", [MAX_GROUP_LINKS, 12])
    def test_embeddings_average_cooccurring_item_vectors_per_study(
        self, spark, max_group_links
    ):
        rng = random.Random(9)
        items = [f"item{i}" for i in range(60)]
        items_by_study = {
            str(study): ["placebo", *rng.sample(items, rng.randrange(4))]
            for study in range(80)
        }
        items_by_study |= {
            "large": [*items[:40], "rare", None],
            "lonely": ["lonely"],
            "half known": ["paired", None],
        }
        pairs = [
            (study, item)
            for study, study_items in items_by_study.items()
            for item in study_items
        ]
        study_items_df = create_df(
            spark,
            [*pairs, (None, "item0"), (None, "stray")],
            "study_key string, item string",
        )

        sign_exprs = (
            f"if(xxhash64(item, {dimension}) < 0, -1, 1)"
            for dimension in range(DIMENSIONS)
        )
        expected = {
            item: np.array(initial_vector)
            for item, *initial_vector in values(
                study_items_df.dropna(), "item", *sign_exprs
            )
        }
        for _ in range(SMOOTHING_STEPS):
            means_by_item = defaultdict(list)
            for study, item in pairs:
                neighbor_vectors = [
                    expected.get(other, np.zeros(DIMENSIONS))
                    for other in items_by_study[study]
                    if other != item
                ]
                if item and neighbor_vectors:
                    means_by_item[item].append(np.mean(neighbor_vectors, axis=0))
            expected = {
                item: np.mean(study_means, axis=0)
                for item, study_means in means_by_item.items()
            }
        assert values(embed_items(study_items_df, max_group_links)) == [
            (item, pytest.approx(list(expected[item]), abs=1e-12))
            for item in sorted(expected)
        ]
