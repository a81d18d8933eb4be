"""Shared constants for payment data, verdicts and alerts."""

# Columns that identify a time series: one series per merchant.
SERIES_KEY = ("merchant_id",)

# Payment statuses. A rise in a risk status signals a problem; refunds are counted but never scored.
STATUSES = ("approved", "denied", "failed", "reversed", "backend_reversed", "refunded")
RISK_STATUSES = ("denied", "failed", "reversed", "backend_reversed")
SCORED_STATUSES = ("approved", *RISK_STATUSES)
TREND_STATUSES = ("denied", "failed", "reversed")
MINUTE_COUNTS = (*STATUSES, "total_count")

# Input features for the hybrid detector's isolation forest.
HYBRID_FEATURES = (
    *STATUSES,
    *(f"{status}_ratio" for status in STATUSES),
    *(
        f"{status}_rolling_{stat}"
        for status in RISK_STATUSES
        for stat in ("mean", "std")
    ),
    "approval_rate",
)

# Authorisation codes tracked individually: insufficient funds (51) and suspected fraud (59).
WATCHED_AUTH_CODES = ("51", "59")

# Signals listed in a verdict: one mandatory rule per risk status, plus the approval drop.
MANDATORY_RULES = {
    status: f"ALERT_{status.upper()}_ABOVE_NORMAL" for status in RISK_STATUSES
}
APPROVAL_DROP_PREFIX = "approved_drop_zscore_"

# Supported alert delivery channels.
CHANNELS = ("console", "slack", "email")

# Maps each ensemble model's key in stored scores to its display label in reports.
MODEL_LABELS = {
    "isolation_forest": "Isolation Forest",
    "lof": "LOF",
    "ocsvm": "One-Class SVM",
    "autoencoder": "Autoencoder",
}
MODELS = tuple(MODEL_LABELS)
