"""Query plan helpers for balanced, recoverable jobs: skew-resistant joins, row numbering and scratch tables."""
