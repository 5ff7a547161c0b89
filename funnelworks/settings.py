"""Business rules of the funnel, gathered in one frozen object.

Every rule the reports depend on (prices, channel labels, stage names,
missing-value sentinels) lives here so that a team can change a price or add
a channel label without touching the plans.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class FunnelRules:
    # Monthly subscription price, share of the restaurant's online sales
    # taken as fees, and the horizon (months) of the annual lifetime value.
    monthly_subscription: Decimal = Decimal("500")
    take_rate: Decimal = Decimal("0.05")
    ltv_horizon_months: int = 12

    # Self-reported attribution labels, matched exactly (case and spaces).
    inbound_labels: tuple[str, ...] = ("Facebook/IG", "Media Outlet", "Youtube", "Word of mouth")
    outbound_labels: tuple[str, ...] = ("Cold call",)

    # CRM stage names of closed deals, matched exactly.
    won_stage: str = "Closed Won"
    lost_stage: str = "Closed Lost"

    # Texts of predicted sales that mean "no prediction".
    prediction_sentinels: tuple[str, ...] = ("nan", "", "0")

    # The five coded lost reasons of the CRM.
    standard_lost_reasons: tuple[str, ...] = (
        "No Demo Held",
        "Lack of Urgency",
        "Price",
        "POS Integration",
        "Missing Features",
    )

    @property
    def ltv_base(self) -> Decimal:
        """Subscription revenue over the horizon (6000 by default)."""
        return self.monthly_subscription * self.ltv_horizon_months

    @property
    def ltv_sales_factor(self) -> Decimal:
        """Multiplier of monthly predicted sales over the horizon (0.60)."""
        return self.take_rate * self.ltv_horizon_months


DEFAULT_RULES = FunnelRules()
