"""Validation policy: tolerances, severity thresholds and rule switches.

Two presets exist. ``CODED`` follows the validators as they were scripted;
``DOCUMENTED`` follows the written test expectations, which differ in a few
places (discounted commission base, free-trial rule, stand-alone
underpricing, severities of wrong rates and discount excess, lapsed
inactive codes).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    name: str = "coded"
    # A commission gap or a discount difference counts only above this.
    tolerance: Decimal = Decimal("0.01")
    # wrong_rate is high above this gap, else medium.
    wrong_rate_high_above: Decimal = Decimal("50")
    # incorrect_discount_amount is high above this excess, else medium.
    discount_high_above: Decimal = Decimal("10")
    # Expected commission on commission + net (the discounted price) when a
    # code is present, instead of on the gross amount.
    discounted_commission_base: bool = False
    # Raise free_trial_unpaid for a trial with zero gross, first in the chain.
    free_trial_rule: bool = False
    # Raise underpriced (amount 0) for a price under the minimum with no gap.
    underpriced_without_gap: bool = False
    # Type and severity of a gap that no other branch explains.
    unexplained_gap_type: str = "unknown"
    unexplained_gap_severity: str = "low"
    # A code with no active rule but a lapsed inactive one is expired_code.
    lapsed_inactive_is_expired: bool = False
    # Recovery queue: order by "amount" or by priority "score".
    queue_order: str = "amount"
    queue_size: int = 20
    priority_weights: dict = field(default_factory=lambda: {
        "critical": 10, "high": 5, "medium": 2})
    default_priority_weight: int = 1
    # Amount bands of the documented severity scale (grade_severity).
    band_high_above: Decimal = Decimal("50")
    band_medium_above: Decimal = Decimal("10")

    def with_(self, **changes) -> "Policy":
        return replace(self, **changes)


CODED = Policy()

DOCUMENTED = Policy(
    name="documented",
    wrong_rate_high_above=Decimal("0"),
    discount_high_above=Decimal("0"),
    discounted_commission_base=True,
    free_trial_rule=True,
    underpriced_without_gap=True,
    unexplained_gap_type="wrong_rate",
    unexplained_gap_severity="high",
    lapsed_inactive_is_expired=True,
    queue_order="score",
)
