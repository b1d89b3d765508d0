"""Spark jobs that build and incrementally maintain a stock-market warehouse."""
