"""Risk labels for default probabilities, and customer segments for model monitoring."""

from duecast.functions.expressions import ThresholdRules

PREDICTION_RULES = ThresholdRules(">", {0.5: 1}, 0)

# A probability equal to a threshold gets the higher risk label in the scoring service and the
# lower one in streaming. Streaming assigns no label to a probability of exactly 0.
SERVICE_LABEL_RULES = ThresholdRules("<", {0.3: "LOW", 0.6: "MEDIUM"}, "HIGH")
STREAM_LABEL_RULES = ThresholdRules(
    "<=", {0.0: None, 0.3: "LOW", 0.6: "MEDIUM"}, "HIGH"
)
APPROVED_CONDITION = "risk_label IS DISTINCT FROM 'HIGH'"

# Upper bounds are inclusive. Null and out-of-range values get a null segment.
AGE_SEGMENT_RULES = ThresholdRules(
    "<=",
    {
        0: None,
        30: "Young (<30)",
        40: "Adult (30-40)",
        50: "Middle (40-50)",
        100: "Senior (50+)",
    },
)
CREDIT_SEGMENT_RULES = ThresholdRules(
    ">", {300_000: "Very High", 150_000: "High", 50_000: "Medium", 0: "Low"}
)
