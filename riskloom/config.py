"""Business settings, used as defaults for function parameters. Monetary amounts are in AED."""

from dataclasses import dataclass
from datetime import datetime, timezone
from decimal import Decimal


@dataclass(frozen=True)
class Costs:
    """Cost parameters for the outcomes of a fraud decision."""

    fraud_multiplier: Decimal = Decimal("4.19")
    """Total loss per unit of a fraudulent amount."""
    false_alarm: int = 50
    """Cost of investigating a legitimate payment (a false positive)."""
    high_value_amount: int = 50_000
    """Payments of this amount or more always go to manual review."""
    manual_review: int = 200
    """Cost of manually reviewing one high-value payment."""
    annual_volume: int = 12_000_000
    """Annual number of payments below `high_value_amount`."""


COSTS = Costs()

# Epoch for a payment's `time_seconds` offset.
TIME_ORIGIN = datetime(2025, 1, 1, tzinfo=timezone.utc)

# Decision threshold and version tag of the classifier in production.
DEPLOYED_THRESHOLD = 0.1621
DEPLOYED_VERSION = "xgb_v4"

REVIEW_QUEUE_SIZE = 500
SEED = 42
