"""Column expressions: rounding, durations, distances, drive times, label cleaning and strict JSON tests."""
