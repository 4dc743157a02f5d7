"""Operators that turn raw text into training data: cleaning, deduplication, mixing and sharding."""
