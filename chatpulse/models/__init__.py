"""Models trained on chat activity and evaluated on holdout data."""
