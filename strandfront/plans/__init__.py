"""Partitioning and execution strategies that distribute work so no group has to fit in a single task."""
