"""Query plan helpers that keep tasks balanced and bounded regardless of data size and skew."""
