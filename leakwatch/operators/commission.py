"""Commission validation.

A priced transaction's expected commission is ``base x base_take_rate / 100``
and its gap ``expected - commission_amount``, both exact decimals. A gap
above the tolerance is a leak. Its one finding is the first branch of the
chain that applies; overcharges are never flagged.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakwatch.functions.money import cents, dec, money_text, percent_of, plain_number_text
from leakwatch.operators.rules import attach_pricing_rule
from leakwatch.policy import CODED, Policy


@dataclass(frozen=True)
class CustomRule:
    """A user-defined branch of the commission chain.

    ``condition``, ``amount`` and ``description`` are Column expressions over
    the scored transaction: its own columns plus ``rule`` (the pricing rule
    struct), ``expected_commission`` and ``gap`` (both exact).
    """
    leakage_type: str
    condition: Column
    severity: str
    amount: Column
    description: Column | None = None


def commission_gap(priced: DataFrame, policy: Policy = CODED) -> DataFrame:
    """Add ``commission_base``, ``expected_commission``, ``gap`` and ``has_gap`` to priced rows."""
    rate = F.col("rule.base_take_rate")
    base = F.col("gross_amount")
    if policy.discounted_commission_base:
        base = F.when(F.col("discount_code").isNotNull(),
                      F.col("commission_amount") + F.col("net_to_seller")).otherwise(base)
    expected = percent_of(base, rate)
    return (priced
            .withColumn("commission_base", base)
            .withColumn("expected_commission", expected)
            .withColumn("gap", F.col("expected_commission") - F.col("commission_amount"))
            .withColumn("has_gap", F.coalesce(F.col("gap") > dec(policy.tolerance), F.lit(False))))


def _description(kind: str) -> Column:
    gross = plain_number_text(F.col("gross_amount"))
    if kind == "missing_commission":
        return F.concat(F.lit("The sale of $"), gross, F.lit(" brought no commission; $"),
                        money_text(F.col("expected_commission")), F.lit(" was due"))
    if kind == "wrong_rate":
        return F.concat(F.lit("Charged at "),
                        plain_number_text(F.coalesce(F.col("commission_rate"), F.lit(Decimal(0)))),
                        F.lit("% where the rule sets "), plain_number_text(F.col("rule.base_take_rate")),
                        F.lit("%, $"), money_text(F.col("gap")), F.lit(" too little"))
    if kind == "underpriced":
        return F.concat(F.lit("Sold for $"), gross, F.lit("; the rule's lowest price is $"),
                        plain_number_text(F.col("rule.minimum_price")))
    if kind == "free_trial_unpaid":
        return F.lit("A free trial that nobody has paid for")
    return F.concat(F.lit("Commission short by $"), money_text(F.col("gap")),
                    F.lit(" with no recognised cause"))


def classify_commission(scored: DataFrame, policy: Policy = CODED,
                        custom_rules: list[CustomRule] | tuple[CustomRule, ...] = ()) -> DataFrame:
    """First-match chain: add ``leakage_type``, ``severity``, ``leak`` (exact
    amount), ``finding_expected``, ``finding_actual`` and ``description``.

    ``leakage_type`` is NULL for a transaction without a finding.
    """
    priced = F.col("rule").isNotNull()
    gap = F.col("has_gap")
    commission = F.col("commission_amount")
    gross = F.col("gross_amount")
    minimum = F.col("rule.minimum_price")
    below_minimum = F.coalesce(gross < minimum, F.lit(False))
    stated_rate = F.coalesce(F.col("commission_rate"), F.lit(Decimal(0)))

    # (condition, type, severity, amount, expected, actual, description)
    branches: list[tuple] = []
    expected = F.col("expected_commission")
    if policy.free_trial_rule:
        trial = F.coalesce(F.col("is_free_trial"), F.lit(False)) & (gross == 0)
        branches.append((trial, F.lit("free_trial_unpaid"), F.lit("medium"),
                         dec(0), F.lit(None).cast(T.DecimalType(10, 2)), commission,
                         _description("free_trial_unpaid")))
    branches.append((gap & (commission == 0), F.lit("missing_commission"), F.lit("critical"),
                     F.col("gap"), expected, commission, _description("missing_commission")))
    wrong_rate_severity = F.when(F.col("gap") > dec(policy.wrong_rate_high_above),
                                 F.lit("high")).otherwise(F.lit("medium"))
    branches.append((gap & (stated_rate < F.col("rule.base_take_rate")), F.lit("wrong_rate"),
                     wrong_rate_severity, F.col("gap"), expected, commission,
                     _description("wrong_rate")))
    branches.append((gap & below_minimum, F.lit("underpriced"), F.lit("medium"),
                     F.col("gap"), expected, commission, _description("underpriced")))
    for rule in custom_rules:
        branches.append((F.coalesce(rule.condition, F.lit(False)), F.lit(rule.leakage_type),
                         F.lit(rule.severity), rule.amount, expected, commission,
                         rule.description if rule.description is not None
                         else F.lit(rule.leakage_type)))
    unexplained_type = policy.unexplained_gap_type
    unexplained_severity = F.lit(policy.unexplained_gap_severity)
    if unexplained_type == "wrong_rate":
        unexplained_severity = wrong_rate_severity
    branches.append((gap, F.lit(unexplained_type), unexplained_severity, F.col("gap"),
                     expected, commission, _description(unexplained_type)))
    if policy.underpriced_without_gap:
        branches.append((below_minimum, F.lit("underpriced"), F.lit("medium"), dec(0),
                         minimum, gross, _description("underpriced")))

    def chain(position: int) -> Column:
        result = None
        for branch in branches:
            cond = priced & branch[0]
            result = (F.when(cond, branch[position]) if result is None
                      else result.when(cond, branch[position]))
        return result

    return (scored
            .withColumn("leakage_type", chain(1))
            .withColumn("severity", chain(2))
            .withColumn("leak", chain(3))
            .withColumn("finding_expected", chain(4))
            .withColumn("finding_actual", chain(5))
            .withColumn("description", chain(6)))


def commission_evidence() -> Column:
    """Evidence of a commission finding as JSON text."""
    return F.to_json(F.struct(
        F.struct(F.col("id"), F.col("seller_id"), F.col("category"), F.col("gross_amount"),
                 F.col("commission_amount").alias("actual_commission"),
                 F.col("commission_rate").alias("actual_rate")).alias("transaction"),
        F.struct(F.col("rule.category").alias("category"),
                 F.col("rule.base_take_rate").alias("expected_rate"),
                 F.col("rule.minimum_price").alias("minimum_price"),
                 F.col("rule.maximum_price").alias("maximum_price")).alias("rules"),
        F.struct(
            F.concat(plain_number_text(F.col("commission_base")), F.lit(" x "),
                     plain_number_text(F.col("rule.base_take_rate")), F.lit("% = $"),
                     money_text(F.col("expected_commission"))).alias("expected"),
            F.concat(F.lit("$"), money_text(F.col("commission_amount")), F.lit(" charged")).alias("actual"),
            F.concat(F.lit("$"), money_text(F.col("gap"))).alias("difference"),
        ).alias("calculation"),
    ), {"ignoreNullFields": "false"})


def score_transactions(transactions: DataFrame, pricing_rules: DataFrame,
                       policy: Policy = CODED,
                       custom_rules: list[CustomRule] | tuple[CustomRule, ...] = ()) -> DataFrame:
    """Every transaction with its rule, gap and (possibly NULL) finding columns."""
    priced = attach_pricing_rule(transactions, pricing_rules)
    return classify_commission(commission_gap(priced, policy), policy, custom_rules)


def commission_findings(transactions: DataFrame, pricing_rules: DataFrame,
                        policy: Policy = CODED,
                        custom_rules: list[CustomRule] | tuple[CustomRule, ...] = (),
                        scored: DataFrame | None = None) -> DataFrame:
    """At most one commission finding per transaction, as ``detected``.

    Amounts are rounded half up to cents. Columns: transaction_id,
    leakage_type, severity, leakage_amount, expected_amount, actual_amount,
    status, description, evidence, created_at (the transaction's).
    """
    if scored is None:
        scored = score_transactions(transactions, pricing_rules, policy, custom_rules)
    return (scored.where(F.col("leakage_type").isNotNull())
            .select(F.col("id").alias("transaction_id"),
                    F.col("leakage_type"),
                    F.col("severity"),
                    cents(F.col("leak")).alias("leakage_amount"),
                    cents(F.col("finding_expected")).alias("expected_amount"),
                    cents(F.col("finding_actual")).alias("actual_amount"),
                    F.lit("detected").alias("status"),
                    F.col("description"),
                    commission_evidence().alias("evidence"),
                    F.col("created_at")))


def mark_transactions(scored: DataFrame, as_of: Column) -> DataFrame:
    """The ledger after validation: leak flag, leaked amount, expected
    commission and rate, and the processing time, on every row.

    ``has_leakage`` is true exactly when the row got a commission finding
    (also one of amount 0); other stored columns are kept.
    """
    has_finding = F.col("leakage_type").isNotNull()
    return (scored
            .withColumn("has_leakage", has_finding)
            .withColumn("leakage_amount",
                        F.when(has_finding, cents(F.col("leak"))).otherwise(dec("0.00"))
                        .cast(T.DecimalType(10, 2)))
            .withColumn("expected_commission", cents(F.col("expected_commission")))
            .withColumn("expected_rate", F.col("rule.base_take_rate").cast(T.DecimalType(5, 2)))
            .withColumn("processed_at", as_of)
            .drop("rule", "commission_base", "gap", "has_gap", "leakage_type", "severity", "leak",
                  "finding_expected", "finding_actual", "description"))


def free_trial_unpaid(transactions: DataFrame, pricing_rules: DataFrame) -> DataFrame:
    """Unpaid free trials: a priced trial transaction with zero gross.

    The documented rule the scripted validator lacks; NULL ``is_free_trial``
    is not a trial.
    """
    priced = attach_pricing_rule(transactions, pricing_rules)
    return (priced
            .where(F.col("rule").isNotNull() & (F.col("is_free_trial") == F.lit(True))
                   & (F.col("gross_amount") == 0))
            .select(F.col("id").alias("transaction_id"),
                    F.lit("free_trial_unpaid").alias("leakage_type"),
                    F.lit("medium").alias("severity"),
                    dec("0.00").cast(T.DecimalType(10, 2)).alias("leakage_amount"),
                    F.lit(None).cast(T.DecimalType(10, 2)).alias("expected_amount")))


def grade_severity(findings: DataFrame, policy: Policy = CODED) -> DataFrame:
    """Documented amount bands: above 50 high, above 10 medium, else low;
    critical stays critical. Adds ``graded_severity``."""
    amount = F.col("leakage_amount")
    graded = (F.when(F.col("severity") == "critical", F.lit("critical"))
              .when(amount > dec(policy.band_high_above), F.lit("high"))
              .when(amount > dec(policy.band_medium_above), F.lit("medium"))
              .otherwise(F.lit("low")))
    return findings.withColumn("graded_severity", graded)
