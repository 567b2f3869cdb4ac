from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql import functions as F

from tallyward.plans.queries import run_data_validation
from tallyward.plans.validation import STORED_AUDITS
from tallyward.quality import queries
from tallyward.quality.bill_review import billing_review_sample
from tallyward.sources.raw import RawLayer
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    bill,
    sort_rows,
    patient,
    collect_rows,
    run_reference_sql,
    visit,
)


def test_counts_each_data_quality_issue_type(spark, make_clinic):
    cities = ["Avon", "avon", "Avon ", "New  Avon", "", None]
    source = make_clinic(
        patients=[
            patient(i, city=city, intake_date="2023-01-10")
            for i, city in enumerate(cities)
        ],
        encounters=[
            *(visit(i, 1, "2023-02-01", provider_id=None) for i in (1, 2, 3)),
            visit(4, 1, "2023-01-09"),
            visit(5, 1, "2023-01-10"),
            visit(6, 1, None),
        ],
        billing=[bill(1, 1, 1000), bill(2, 404, "1000.01"), bill(3, None, None)],
    )
    assert dict(queries.data_quality_summary(spark, source).collect()) == {
        "missing_provider": 3,
        "visit_before_intake": 1,
        "duplicate_encounter": 2,
        "overpaid_bill": 1,
        "orphaned_bill": 2,
        "city_format": 3,
    }
    assert collect_rows(queries.duplicate_encounters(spark, source)) == [
        (1, None, "2023-02-01", 3)
    ]
    raw_cities = [city for (city,) in queries.raw_city_values(spark, source).collect()]
    assert raw_cities == [None, "", "Avon", "Avon ", "New  Avon", "avon"]
    standardized = [
        city for (city,) in queries.standardized_city_values(spark, source).collect()
    ]
    assert standardized == [None, "", "AVON", "NEW AVON"]


def test_validation_writes_all_audits_and_overwrites_previous_run(
    spark, small_clinic, messy_clinic, target
):
    run_data_validation(spark, small_clinic, target)
    run_data_validation(spark, messy_clinic, target)
    audit_names = [audit.__name__ for audit in STORED_AUDITS]
    for name in (*audit_names, "offending_records", "data_quality_summary"):
        assert_matches_sql(
            spark.read.parquet(f"{target}/{name}.parquet"), messy_clinic, name
        )


def test_export_keys_are_compared_as_exact_strings(spark, make_clinic):
    records = [
        ("patients", [key] + [None] * 10)
        for key in ("1", "1", "1", "01", "", None, None)
    ]
    records += [("diagnoses", [key, "F10"]) for key in ("1", "001", "001", None)]
    records += [
        ("diagnoses", ["404"]),
        ("Diagnoses", ["404", "F10"]),
        ("diagnoses", None),
    ]
    source = make_clinic(
        export_rows=[
            {"row_id": i, "table_name": name, "field_values": values}
            for i, (name, values) in enumerate(records)
        ]
    )
    assert ("patients", 2, 1) in queries.check_primary_keys(spark, source).collect()
    assert sort_rows(queries.check_foreign_keys(spark, source).collect()) == [
        ("diagnoses", "patient_id", 2),
        ("encounters", "patient_id", 0),
    ]
    type_mismatches_df = queries.check_column_types(spark, source).filter(
        "bad_rows > 0"
    )
    assert type_mismatches_df.collect() == [("patients", "patient_id", 1)]


def test_identity_clusters_transitively_link_records_matching_on_two_fields(
    spark, make_clinic
):
    demographics = {
        5: ("Ana", "Diaz", "Avon", "1980-01-01"),
        3: (" ana", "DIAZ ", "Bath", "1980-01-01"),
        9: ("Ana", "Roth", "Bath", "1980-01-01"),
        1: ("Ana", "Diaz", "Avon", "1980-01-02"),
        20: ("Bo", "", None, "1980-01-01"),
        21: ("Bo", "", None, "1980-01-01"),
        30: ("Cy", "Orr", "Avon", "1900-01-01"),
        31: ("Cy", "Orr", "Avon", "1900-01-01"),
    }
    source = make_clinic(
        patients=[
            patient(
                key,
                first_name=first,
                last_name=last,
                city=city,
                date_of_birth=birth_date,
            )
            for key, (first, last, city, birth_date) in demographics.items()
        ]
    )
    expected = [
        (key, 3, 3) if key in (3, 5, 9) else (key, key, 1) for key in demographics
    ]
    assert_same_rows(
        queries.patient_identity_clusters(spark, source).collect(), expected
    )


def test_city_repair_merges_spelling_variants_but_not_similar_cities(
    spark, make_clinic
):
    # Synthetic test data: city names, most of them deliberately misspelled.
    spellings = {
        "Fort Orskow": (300, "FORT ORSKOW", "unchanged"),
        "Ft. Orskow": (5, "FORT ORSKOW", "cleaned"),
        "\tFort   Orskow\xa0(ask first)": (1, "FORT ORSKOW", "cleaned"),
        "Fort Osrkow": (3, "FORT ORSKOW", "respelled"),
        "Fort Osrkw": (1, "FORT ORSKOW", "respelled"),
        "Ft Orrskow": (1, "FORT ORSKOW", "respelled"),
        "Forto rskow": (1, "FORT ORSKOW", "respelled"),
        "Fort Orskaw": (1, "FORT ORSKOW", "respelled"),
        "Fort Norskow": (4, "FORT NORSKOW", "unchanged"),
        "Santa Anna": (90, "SANTA ANNA", "unchanged"),
        "Santa Ana": (20, "SANTA ANA", "unchanged"),
        "Pelvany": (40, "PELVANY", "unchanged"),
        "Zelvany": (1, "ZELVANY", "unchanged"),
        "X": (1, "X", "unchanged"),
        " ": (2, None, "missing"),
        None: (6, None, "missing"),
    }
    cities = [
        city
        for city, (num_patients, *_) in spellings.items()
        for _ in range(num_patients)
    ]
    source = make_clinic(
        patients=[patient(i, city=city) for i, city in enumerate(cities)]
    )
    expected = [
        (
            city and city.replace("  ", " ").strip(" ").upper(),
            repaired,
            repair_type,
            num_patients,
        )
        for city, (num_patients, repaired, repair_type) in spellings.items()
    ]
    assert_same_rows(queries.city_name_repair(spark, source).collect(), expected)


def test_injected_billing_errors_rank_first(spark, make_clinic):
    encounters = [visit(i, 1, "2023-01-01", provider_id=i % 10) for i in range(400)]
    # Provider 9 consistently charges a third more, which is not an anomaly.
    charges = [(133 if i % 10 == 9 else 100) + i % 7 for i in range(400)]
    bills = [
        bill(i, i, charge * 8 / 10, amount_billed=charge)
        for i, charge in enumerate(charges)
    ]
    encounters += [
        visit(i, 1, "2023-01-02", show_status="No Show") for i in range(400, 440)
    ]
    bills += [bill(i, i, 0, amount_billed=100) for i in range(400, 440)]
    bills += [
        bill(500, 1, 0, amount_billed=100, payment_status="Denied"),
        bill(501, None, None, amount_billed=None),
        bill(901, 1, 8000, amount_billed=10000),
        bill(902, 2, -80, amount_billed=100),
        bill(903, 400, 80, amount_billed=100),
        bill(904, 3, 108, amount_billed=135),
    ]
    source = make_clinic(encounters=encounters, billing=bills)
    ranked = (
        queries.billing_anomaly_scores(spark, source).orderBy("anomaly_rank").collect()
    )

    assert len(ranked) == len(bills)
    assert [(row.anomaly_rank, row.billing_id) for row in ranked[:4]] == [
        (rank, 900 + rank) for rank in (1, 2, 3, 4)
    ]
    assert ranked[3].anomaly_score > 4 and ranked[4].anomaly_score < 2


def test_anomaly_scores_complement_rule_based_audits_and_are_unbounded(
    spark, make_clinic
):
    encounters = [visit(i, 1, "2023-01-01", provider_id=i % 10) for i in range(500)]
    # Provider 9 consistently charges double, and a fifth of all payments are reversed.
    bills = [
        bill(i, i, sign * charge * 8 / 10, amount_billed=charge, payment_status=status)
        for i in range(500)
        for charge in [(200 if i % 10 == 9 else 100) + i % 7]
        for sign, status in [(1, "Settled") if i < 400 else (-1, "Reversed")]
    ]
    # (amount billed, amount paid) pairs, ordered from most to least anomalous.
    outliers = [
        (100, 800_000),
        (None, 80_000),
        (10_000, 8000),
        (100, 8000),
        (100, 1000),
        (100, 130),
    ]
    bills += [
        bill(900 + i, i, paid, amount_billed=billed)
        for i, (billed, paid) in enumerate(outliers)
    ]
    source = make_clinic(encounters=encounters, billing=bills)
    ranked = (
        queries.billing_anomaly_scores(spark, source).orderBy("anomaly_rank").collect()
    )

    assert [(row.anomaly_rank, row.billing_id) for row in ranked[:6]] == [
        (i + 1, 900 + i) for i in range(6)
    ]
    assert ranked[6].anomaly_score < 2


def test_large_review_sample_selects_lowest_hashes(spark, make_clinic):
    source = make_clinic(billing=[bill(i, 1, 10) for i in range(3000)])
    expected_df = spark.range(3000).orderBy(F.xxhash64(F.lit(0), "id")).limit(1500)
    sample_df = queries.billing_review_sample(spark, source, size=1500)
    assert sorted(collect_rows(sample_df, "billing_id")) == sorted(
        collect_rows(expected_df)
    )


def test_review_sample_is_uniform_weighted_and_deterministic(
    spark, clinic, messy_clinic
):
    for source in (clinic, messy_clinic):
        strata = defaultdict(list)
        sampled_indices = defaultdict(list)
        for row in run_reference_sql(source, "FROM billing ORDER BY billing_id"):
            strata[row[2], row[5]].append(row)
        sample = queries.billing_review_sample(spark, source).collect()
        for row in sample:
            stratum = strata[row.insurance_type, row.payment_status]
            assert row.stratum_size == len(stratum)
            sampled_indices[row.insurance_type, row.payment_status].append(
                stratum.index(row[:6])
            )

        for key, bills in strata.items():
            assert (
                len(set(sampled_indices[key]))
                == len(sampled_indices[key])
                == min(100, len(bills))
            )
            assert (
                len(bills) <= 100
                or 0.35 < sum(sampled_indices[key]) / 100 / len(bills) < 0.65
            )
        assert sum(row.weight for row in sample) == pytest.approx(
            sum(map(len, strata.values()))
        )

        shuffled_df = (
            RawLayer.read(spark, source).billing.orderBy(F.rand(1)).repartition(5)
        )
        assert_same_rows(billing_review_sample(shuffled_df).collect(), sample)
        assert set(billing_review_sample(shuffled_df, seed=1).collect()) != set(sample)
