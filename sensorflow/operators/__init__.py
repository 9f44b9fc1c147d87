"""Operators: DataFrame -> DataFrame functions for routing, aggregation,
windows, lateness, timers and stateful alerts."""
