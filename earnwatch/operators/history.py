"""Month-over-month analyses of earner history.

Every analysis first aggregates the ledger to one row per earner and month. This removes the skew
caused by large fleets, so per-earner windows and collected lists stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch.functions import rules
from earnwatch.functions.money import INCOME_TYPE, round_to_cents, total
from earnwatch.functions.periods import month_number, period_label
from earnwatch.operators.classification import (
    filter_non_null_earners,
    classify,
    filter_valid_periods,
    with_net_income,
)
from earnwatch.operators.quality import get_distinct_statements
from earnwatch.policy import Policy


def earner_months(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Return each earner's highest net per calendar month, omitting months without a net."""
    return (
        with_net_income(filter_non_null_earners(filter_valid_periods(ledger)), policy)
        .groupBy(c.EARNER, month_number().alias(c.MONTH_NO))
        .agg(F.max(c.NET).alias(c.MONTH_NET))
    )


def earner_month_window() -> WindowSpec:
    """Return a window partitioned by earner and ordered by month."""
    return Window.partitionBy(c.EARNER).orderBy(c.MONTH_NO)


def enrollment_movements(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Return the earners entering or leaving full coverage each month through the audit month."""
    previous_net = F.col("previous_net")
    current_net = F.col(c.MONTH_NET)
    movement = F.when(current_net >= policy.threshold, "ENROLL").otherwise("WITHDRAW")
    return (
        _pair_with_previous_month(ledger, policy)
        .filter(rules.straddles_threshold(previous_net, current_net, policy.threshold))
        .select(
            c.EARNER,
            _period_column(),
            movement.alias("movement"),
            previous_net,
            current_net,
        )
    )


def status_transitions(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Count monthly transitions among mandatory, independent and absent through the audit month."""
    previous_net = F.col("previous_net")
    current_net = F.col(c.MONTH_NET)
    transitions = (
        _pair_with_previous_month(ledger, policy)
        .groupBy(
            c.MONTH_NO,
            rules.classify_status_if_present(
                previous_net.isNotNull(), previous_net, policy
            ).alias("from_status"),
            rules.classify_status_if_present(
                current_net.isNotNull(), current_net, policy
            ).alias("to_status"),
        )
        .agg(F.count("*").alias("earners"))
    )
    from_status_total = F.sum("earners").over(
        Window.partitionBy(c.MONTH_NO, "from_status")
    )
    share = F.col("earners") / from_status_total
    return transitions.select(
        _period_column(), "from_status", "to_status", "earners", share.alias("share")
    )


def coverage_spells(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Find each earner's runs of consecutive mandatory months."""
    covered_months = earner_months(
        ledger.filter(rules.defense_net(policy) >= policy.threshold), policy
    )
    # Gaps and islands: month number minus row number is constant within a spell and identifies it.
    return (
        covered_months.withColumn(
            "spell", F.col(c.MONTH_NO) - F.row_number().over(earner_month_window())
        )
        .groupBy(c.EARNER, "spell")
        .agg(
            period_label(F.min(c.MONTH_NO)).alias("first_period"),
            period_label(F.max(c.MONTH_NO)).alias("last_period"),
            F.count("*").cast("int").alias("covered_months"),
            total(c.MONTH_NET).alias("net_total"),
        )
        .drop("spell")
    )


def rolling_net_status(
    ledger: DataFrame, policy: Policy, window_months: int = 3
) -> DataFrame:
    """Classify each month by its own net and by its rolling average net.

    The window spans ``window_months`` calendar months; only the months worked are averaged.
    """
    rolling_window = earner_month_window().rangeBetween(1 - window_months, 0)
    month_count = F.count("*").over(rolling_window).cast("int")
    return (
        earner_months(ledger, policy)
        .select(
            c.EARNER,
            _period_column(),
            c.MONTH_NET,
            month_count.alias("months_averaged"),
            round_to_cents(F.sum(c.MONTH_NET).over(rolling_window) / month_count).alias(
                "rolling_net"
            ),
        )
        .withColumns(
            {
                "monthly_status": rules.classify_status(
                    F.col(c.MONTH_NET), policy.threshold
                ),
                "rolling_status": rules.classify_status(
                    F.col("rolling_net"), policy.threshold
                ),
            }
        )
    )


def build_annual_statements(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Total income, taxes and mandatory months per earner and tax year, after deduplication."""
    sum_columns = {
        "gross_total": c.GROSS,
        "net_total": c.NET,
        "iva_total": c.IVA,
        "isr_total": c.ISR,
    }
    # Use a 12-bit mask to count distinct months without an extra shuffle.
    month_bit = F.call_function("shiftleft", F.lit(1), month_number() % 12)
    mandatory_bit = F.when(F.col(c.NET) >= policy.threshold, month_bit).otherwise(0)
    return (
        get_distinct_statements(filter_valid_periods(ledger))
        .withColumn(c.NET, rules.defense_net(policy))
        .groupBy(c.EARNER, F.floor(month_number() / 12).cast("int").alias("tax_year"))
        .agg(
            F.bit_count(F.bit_or(month_bit)).alias("active_months"),
            F.bit_count(F.bit_or(mandatory_bit)).alias("mandatory_months"),
            *(total(source).alias(name) for name, source in sum_columns.items()),
        )
    )


def vehicle_category_changes(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Find category changes since each earner's last active month, with their effect on the net.

    A month's category is the one with the highest income; ties go to the first alphabetically.
    """
    category = F.col(c.CATEGORY)
    income = F.col(c.INCOME)
    max_by_category = {
        name: F.max(F.when(category == name, income)) for name in policy.categories
    }
    max_income = F.array_max(F.array(*max_by_category.values()))
    months = (
        filter_non_null_earners(filter_valid_periods(ledger))
        .filter(F.col(c.GROSS).isNotNull() & category.isin(policy.categories))
        .withColumn(c.INCOME, rules.defense_income())
        .groupBy(c.EARNER, month_number().alias(c.MONTH_NO))
        .agg(
            max_income.alias(c.INCOME),
            rules.first_match(
                (amount == max_income, name) for name, amount in max_by_category.items()
            ).alias(c.CATEGORY),
        )
    )
    net = round_to_cents(income * rules.vehicle_multiplier(policy))
    previous_category_net = round_to_cents(
        income * rules.vehicle_multiplier(policy, "previous_category")
    )
    return (
        months.withColumns(
            {
                "previous_month": F.lag(c.MONTH_NO).over(earner_month_window()),
                "previous_category": F.lag(category).over(earner_month_window()),
            }
        )
        .filter(category != F.col("previous_category"))
        .select(
            c.EARNER,
            _period_column(),
            category,
            period_label(F.col("previous_month")).alias("previous_period"),
            "previous_category",
            net.alias(c.MONTH_NET),
            previous_category_net.alias("net_at_previous_category"),
            rules.straddles_threshold(
                net, previous_category_net, policy.threshold
            ).alias("status_changed"),
        )
    )


def cohort_first_mandatory(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Cumulatively count earners reaching the threshold, by starting cohort and months elapsed."""
    month = month_number()
    cohort_month = F.col("start")
    cohort_counts = (
        with_net_income(
            filter_non_null_earners(
                _filter_through_audit_month(filter_valid_periods(ledger), policy)
            ),
            policy,
        )
        .groupBy(c.EARNER)
        .agg(
            F.min(month).alias("start"),
            F.min(F.when(F.col(c.NET) >= policy.threshold, month)).alias(
                "first_reached"
            ),
        )
        .groupBy(cohort_month, (F.col("first_reached") - cohort_month).alias("wait"))
        .agg(F.count("*").alias("earners"))
    )
    months_elapsed = F.explode(F.sequence(F.lit(0), policy.month_no - cohort_month))
    reached_count = F.when(
        F.col("wait") <= F.col("months_elapsed"), F.col("earners")
    ).otherwise(0)
    return (
        cohort_counts.withColumn("months_elapsed", months_elapsed)
        .groupBy(period_label(cohort_month).alias("cohort"), "months_elapsed")
        .agg(
            F.sum("earners").alias("cohort_size"), F.sum(reached_count).alias("reached")
        )
        .withColumn("reached_share", F.col("reached") / F.col("cohort_size"))
    )


def income_spikes(
    ledger: DataFrame, policy: Policy, min_months: int = 6, max_deviations: int = 5
) -> DataFrame:
    """Find months over ``max_deviations`` median absolute deviations from the earner's median net."""
    months = F.col("months")
    median = F.col("median_net")
    net = F.col(c.MONTH_NET)
    monthly_nets = months[c.MONTH_NET]

    def lower_median(values: Column) -> Column:
        return F.element_at(
            F.sort_array(values), F.ceil(F.size(months) / 2).cast("int")
        )

    median_deviation = lower_median(
        F.transform(monthly_nets, lambda value: F.abs(value - median))
    ).cast(INCOME_TYPE)
    return (
        earner_months(ledger, policy)
        .groupBy(c.EARNER)
        .agg(F.collect_list(F.struct(c.MONTH_NO, net)).alias("months"))
        .filter(F.size(months) >= min_months)
        .withColumn("median_net", lower_median(monthly_nets))
        .withColumn("median_deviation", median_deviation)
        .select(c.EARNER, median, "median_deviation", F.inline(months))
        .filter(F.abs(net - median) > F.col("median_deviation") * max_deviations)
        .select(
            c.EARNER,
            _period_column(),
            net,
            median,
            "median_deviation",
            rules.straddles_threshold(net, median, policy.threshold).alias(
                "crosses_threshold"
            ),
        )
    )


def build_case_files(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Build the monthly history of each earner with a referral case or alert in the audit month."""
    is_audit_month = F.col(c.PERIOD) == policy.period
    months = (
        classify(filter_non_null_earners(filter_valid_periods(ledger)), policy)
        .groupBy(*c.EARNER_MONTH_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.max(c.NET).alias("highest_net"),
            F.count_if(rules.is_alert()).alias("alert_rows"),
            F.count_if(is_audit_month & rules.is_referral_case()).alias(
                "referral_cases"
            ),
        )
    )
    history = F.collect_list(
        F.struct(c.PERIOD, "row_count", "highest_net", "alert_rows")
    )
    return (
        months.groupBy(c.EARNER)
        .agg(
            F.sum("referral_cases").alias("referral_cases"),
            F.sum(F.when(is_audit_month, F.col("alert_rows"))).alias("tax_alerts"),
            F.sort_array(history).alias("history"),
        )
        .filter((F.col("referral_cases") > 0) | (F.col("tax_alerts") > 0))
    )


def _period_column() -> Column:
    return period_label(F.col(c.MONTH_NO)).alias(c.PERIOD)


def _filter_through_audit_month(ledger: DataFrame, policy: Policy) -> DataFrame:
    return ledger.filter(F.col(c.PERIOD) <= policy.period)


def _pair_with_previous_month(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Pair each earner's monthly net with the previous month's, wherever either exists."""
    month, net = F.col(c.MONTH_NO), F.col(c.MONTH_NET)
    has_previous_month = F.lag(month).over(earner_month_window()) == month - 1
    has_next_month = F.lead(month).over(earner_month_window()).eqNullSafe(month + 1)

    def build_transition(
        to_month: Column, previous_net: Column, current_net: Column
    ) -> Column:
        return F.struct(
            to_month.alias(c.MONTH_NO),
            previous_net.alias("previous_net"),
            current_net.alias(c.MONTH_NET),
        )

    to_active = build_transition(
        month, F.when(has_previous_month, F.lag(net).over(earner_month_window())), net
    )
    to_absent = F.when(
        ~has_next_month, build_transition(month + 1, net, F.lit(None).cast(INCOME_TYPE))
    )
    return (
        earner_months(_filter_through_audit_month(ledger, policy), policy)
        .select(c.EARNER, F.array(to_active, to_absent).alias("steps"))
        .select(c.EARNER, F.inline("steps"))
        .filter(month <= policy.month_no)
    )
