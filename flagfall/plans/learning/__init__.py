"""Statistical models on the fact table, each fitted by aggregating its full training set."""
