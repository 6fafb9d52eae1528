"""Reusable operators over any DataFrame: columns, cleaning, profiling, ordering,
features, models, evaluation and tuning."""
