"""Native Spark column expressions that return null on malformed input instead of raising."""
