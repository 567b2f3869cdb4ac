"""Revenue reports by period, payer and city.

Window functions run over years, months or payment statuses, after visits are aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyward.defaults import REPORT_YEAR
from tallyward.functions.dates import in_year
from tallyward.functions.numbers import MONEY, money_sum, percent, ratio, share
from tallyward.operators.ordered import through_current_row
from tallyward.operators.relational import join_groups
from tallyward.operators.sizing import estimate_partitions, repartition_by_keys
from tallyward.reports import measures
from tallyward.sources.workspace import materialize
from tallyward.staging.layer import StagingLayer
from tallyward.staging.rules import join_encounters


def _change_from_previous(column: str, window: WindowSpec) -> Column:
    return F.col(column) - F.lag(column).over(window)


def _percent_change(column: str, window: WindowSpec) -> Column:
    return percent(_change_from_previous(column, window), F.lag(column).over(window))


def _aggregate_by_year(staging: StagingLayer, *keys: str) -> DataFrame:
    return staging.billed_visits.groupBy(F.year("visit_date").alias("year"), *keys).agg(
        measures.total_encounters(), measures.total_revenue()
    )


def _aggregate_by_month(staging: StagingLayer, year: int) -> DataFrame:
    return (
        staging.billed_visits_in(year)
        .groupBy(
            F.year("visit_date").alias("year"), F.month("visit_date").alias("month")
        )
        .agg(measures.total_revenue())
    )


def _monthly_window() -> WindowSpec:
    return Window.partitionBy("year").orderBy("month")


def yearly_performance(staging: StagingLayer) -> DataFrame:
    """Return the billed visit count, revenue and average payment per year."""
    return (
        _aggregate_by_year(staging)
        .withColumn("avg_revenue_per_encounter", measures.revenue_per_encounter(1))
        .orderBy("year")
    )


def yearly_change(staging: StagingLayer) -> DataFrame:
    """Return the percent change in revenue and volume from the previous year with billed visits."""
    year_window = Window.orderBy("year")
    return _aggregate_by_year(staging).select(
        "year",
        "total_revenue",
        _percent_change("total_revenue", year_window).alias("revenue_change_pct"),
        "total_encounters",
        _percent_change("total_encounters", year_window).alias("encounter_change_pct"),
    )


def revenue_by_payer_year(staging: StagingLayer) -> DataFrame:
    """Return revenue by year and billed payer, which may differ from the patient's own payer."""
    return (
        _aggregate_by_year(staging, "insurance_type")
        .drop("total_encounters")
        .orderBy("year", F.desc("total_revenue"), "insurance_type")
    )


def payer_yearly_change(staging: StagingLayer) -> DataFrame:
    """Return each billed payer's yearly average payment and revenue change from its prior year."""
    payer_window = Window.partitionBy("insurance_type").orderBy("year")
    return _aggregate_by_year(staging, "insurance_type").select(
        "year",
        "insurance_type",
        "total_revenue",
        measures.revenue_per_encounter(2).alias("revenue_per_encounter"),
        _change_from_previous("total_revenue", payer_window)
        .cast(MONEY)
        .alias("revenue_change"),
        _percent_change("total_revenue", payer_window).alias("revenue_change_pct"),
    )


def monthly_running_revenue(
    staging: StagingLayer, year: int = REPORT_YEAR
) -> DataFrame:
    """Return a year's monthly revenue and running total. Months without visits are omitted."""
    running_total = (
        F.sum("total_revenue").over(through_current_row(_monthly_window())).cast(MONEY)
    )
    return (
        _aggregate_by_month(staging, year)
        .select("month", "total_revenue", running_total.alias("running_total"))
        .orderBy("month")
    )


def monthly_revenue_change(staging: StagingLayer, year: int = REPORT_YEAR) -> DataFrame:
    """Return the month-over-month revenue change within a year, skipping months without visits."""
    change = F.col("monthly_change")
    trend = (
        F.when(change > 0, "Increase")
        .when(change < 0, "Decrease")
        .otherwise("No Change")
    )
    return (
        _aggregate_by_month(staging, year)
        .withColumn(
            "monthly_change",
            _change_from_previous("total_revenue", _monthly_window()).cast(MONEY),
        )
        .select("month", "total_revenue", change, trend.alias("trend"))
        .orderBy("month")
    )


def revenue_moving_average(
    staging: StagingLayer, year: int = REPORT_YEAR, months: int = 3
) -> DataFrame:
    """Return a year's monthly revenue and its moving average over ``months`` months with visits."""
    if months < 1:
        raise ValueError("The average must cover at least one month")
    window = _monthly_window().rowsBetween(1 - months, Window.currentRow)
    mean = ratio(F.sum("total_revenue").over(window), F.count("*").over(window), 2)
    return _aggregate_by_month(staging, year).select(
        "month", "total_revenue", mean.alias("moving_avg")
    )


def period_revenue_split(
    staging: StagingLayer, year: int = REPORT_YEAR, cut_month: int = 6
) -> DataFrame:
    """Split a year's revenue into two periods: up to and including ``cut_month``, and after it."""
    period = F.when(F.month("visit_date") <= cut_month, "first").otherwise("second")
    pct_of_year = percent(
        "total_revenue", F.sum("total_revenue").over(Window.partitionBy("year"))
    )
    return (
        staging.billed_visits_in(year)
        .groupBy(F.year("visit_date").alias("year"), period.alias("period"))
        .agg(measures.total_revenue())
        .select("period", "total_revenue", pct_of_year.alias("pct_of_year"))
    )


def revenue_by_city(staging: StagingLayer) -> DataFrame:
    """Return patient count, revenue and average payment (highest first) per standardised city."""
    return (
        measures.aggregate_billed_visits(staging.billed_visits, "patient_id")
        .join(staging.patients, "patient_id")
        .groupBy("city")
        .agg(
            F.count("*").alias("patient_count"),
            *measures.sum_measures("total_revenue", "total_encounters"),
        )
        .withColumn("avg_revenue_per_encounter", measures.revenue_per_encounter(1))
        .drop("total_encounters")
        .orderBy(F.desc("avg_revenue_per_encounter"), "city")
    )


def city_payer_mix_effect(staging: StagingLayer) -> DataFrame:
    """Compute how much of each city's average payment is explained by its payer mix.

    The expected value assigns each visit its billed payer's clinic-wide average payment.
    ``local_effect`` is the actual average minus the expected value.
    """
    payer_mix = (
        measures.aggregate_billed_visits(
            staging.billed_visits, "patient_id", "insurance_type"
        )
        .join(staging.patients.select("patient_id", "city"), "patient_id")
        .groupBy("city", "insurance_type")
        .agg(*measures.sum_measures("total_encounters", "total_revenue"))
    )
    visit_count = F.col("total_encounters")
    mean_payment = F.sum("total_revenue").cast("double") / F.sum(visit_count)
    payer_averages = payer_mix.groupBy("insurance_type").agg(
        mean_payment.alias("usual_payment")
    )
    expected_payment = F.sum(visit_count * F.col("usual_payment")) / F.sum(visit_count)
    return (
        join_groups(payer_mix, payer_averages, ["insurance_type"])
        .groupBy("city")
        .agg(
            *measures.sum_measures("total_encounters"),
            mean_payment.alias("avg_revenue_per_encounter"),
            expected_payment.alias("expected_revenue_per_encounter"),
            (mean_payment - expected_payment).alias("local_effect"),
        )
    )


def claim_outcomes_by_payer(staging: StagingLayer) -> DataFrame:
    """Aggregate the bills for staged visits by visit year, payer and payment status.

    Uses raw billing, so it includes the pending and overpaid bills excluded from revenue.
    """
    payer_year_keys = ["year", "insurance_type"]
    total_bills = F.sum("bill_count").over(Window.partitionBy(payer_year_keys))
    return (
        join_encounters(staging.raw.billing, staging.visits)
        .withColumn("year", F.year("visit_date"))
        .groupBy(*payer_year_keys, "payment_status")
        .agg(
            F.count("*").alias("bill_count"),
            measures.total_billed(),
            money_sum("amount_paid").alias("total_paid"),
        )
        .withColumn("pct_of_bills", share("bill_count", total_bills))
    )


def revenue_change_drivers(
    staging: StagingLayer, year: int = REPORT_YEAR, base_year: int | None = None
) -> DataFrame:
    """Decompose the revenue change since ``base_year`` (default: prior year) into volume and yield.

    For each billed payer and visit type, ``volume_effect`` is the change in visit count times the
    base year's average payment, and ``yield_effect`` is the remainder. For groups with no visits
    in the base year, the entire change is attributed to volume.
    """
    in_base_year = in_year("visit_date", year - 1 if base_year is None else base_year)
    in_report_year = in_year("visit_date", year)
    base_visits = F.col("base_encounters")
    base_revenue = F.col("base_revenue")
    visit_delta = F.col("report_encounters") - base_visits
    volume_effect = F.coalesce(
        ratio(visit_delta * base_revenue, base_visits, 2), "report_revenue"
    )
    yield_effect = F.col("report_revenue") - base_revenue - F.col("volume_effect")
    return (
        staging.billed_visits.filter(in_base_year | in_report_year)
        .groupBy("insurance_type", "visit_type")
        .agg(
            F.count_if(in_base_year).alias("base_encounters"),
            F.count_if(in_report_year).alias("report_encounters"),
            money_sum(F.when(in_base_year, F.col("amount_paid"))).alias("base_revenue"),
            money_sum(F.when(in_report_year, F.col("amount_paid"))).alias(
                "report_revenue"
            ),
        )
        .withColumn("volume_effect", volume_effect)
        .withColumn("yield_effect", yield_effect.cast(MONEY))
    )


def kpi_cube(staging: StagingLayer) -> DataFrame:
    """Build a cube of volume, revenue, collection and no-show KPIs by year, payer and department.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (year = 4, payer = 2, department = 1)
    that distinguishes subtotals from null values. Visits are pre-aggregated by patient and all
    dimensions. Only the totals across patients are cubed, and each patient's grouping sets are
    deduplicated within one task, which avoids shuffling a row per patient and subtotal.
    """
    dimension_bits = {"year": 4, "insurance_type": 2, "department": 1}
    dimensions = list(dimension_bits)
    rollup_level = F.col("rollup_level")
    sum_exprs = measures.sum_measures(
        "total_encounters", "total_billed", "total_revenue", "no_shows"
    )

    def aggregate_visits(visits: DataFrame) -> DataFrame:
        return visits.groupBy(*dimensions, "patient_id").agg(
            measures.total_encounters(),
            measures.total_billed(),
            measures.total_revenue(),
            measures.no_shows(),
        )

    def null_if_rolled_up(name: str) -> Column:
        return F.when(
            rollup_level.bitwiseAND(dimension_bits[name]) == 0, F.col(name)
        ).alias(name)

    visits = staging.billed_visits.withColumn("year", F.year("visit_date"))
    patient_totals = materialize(staging.per_patient(visits, aggregate_visits))
    cube_totals = (
        patient_totals.groupBy(dimensions)
        .agg(*sum_exprs)
        .cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("rollup_level"), *sum_exprs)
    )
    patient_counts = (
        repartition_by_keys(patient_totals, ["patient_id"], estimate_partitions(visits))
        .withColumn("rollup_level", F.explode(F.lit(list(range(1 << len(dimensions))))))
        .select("patient_id", rollup_level, *map(null_if_rolled_up, dimensions))
        .distinct()
        .groupBy(rollup_level, *dimensions)
        .agg(F.count("patient_id").alias("patient_count"))
    )
    return join_groups(
        cube_totals, patient_counts, ["rollup_level", *dimensions]
    ).select(
        "rollup_level",
        *dimensions,
        "total_encounters",
        "patient_count",
        "total_billed",
        "total_revenue",
        percent("total_revenue", "total_billed").alias("collection_rate"),
        measures.no_show_rate().alias("no_show_rate"),
    )
