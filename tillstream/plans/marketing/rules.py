"""Rules for classifying app promotion events."""

# Exclude uninstalls, which are not conversions. Events with a null behaviour are included.
IS_PROMOTION = "behavior IS DISTINCT FROM 'UNINSTALL'"

# The channel and behaviour under which totals are reported.
TOTAL_CHANNEL = "app marketing"
TOTAL_BEHAVIOR = "total"
