"""Names and defaults shared by every module."""

from __future__ import annotations

from dataclasses import dataclass

# The seven model features, in the order every model bundle expects them.
FEATURES = (
    "total_events",
    "view_count",
    "addtocart_count",
    "unique_items",
    "activity_span_ms",
    "cart_to_view_ratio",
    "events_per_unique_item",
)
# The five counted features; the last two features are ratios of these.
BASE_FEATURES = FEATURES[:5]

# Canonical event names of the click log.
VIEW, CART, TRANSACTION = "view", "addtocart", "transaction"
EVENT_NAMES = (VIEW, CART, TRANSACTION)

# Epoch-millisecond timestamps below this value are seconds sent by mistake.
MIN_EPOCH_MS = 10**12

# The crawler visitor known to dominate the click log.
CRAWLER_VISITOR = 10000000007

# Threshold grid used for every threshold sweep: 0.05 to 0.95 by 0.05, then 0.97, 0.98, 0.99.
THRESHOLD_GRID = tuple(round(0.05 * i, 2) for i in range(1, 20)) + (0.97, 0.98, 0.99)

# Weights of the business score that ranks models: AP, F1, precision, recall, ROC-AUC.
BUSINESS_WEIGHTS = {
    "average_precision": 0.45,
    "f1": 0.30,
    "precision": 0.15,
    "recall": 0.05,
    "roc_auc": 0.05,
}


@dataclass(frozen=True)
class Windows:
    """Snapshot windows in whole days."""

    observe_days: int = 30
    target_days: int = 14
    step_days: int = 7
    min_events: int = 2
    min_cutoffs: int = 10
    min_train: int = 3


DEFAULT_WINDOWS = Windows()
