"""Spark ML models trained on the fire season's data. All use a chronological train/test split."""
