"""Multi-label multinomial Naive Bayes.

Each input document (a *story*) is a row with array columns `topics` and `tokens`. A model is a count table
with schema `(kind, topic, word, n)`; `topic` and `word` are null for kinds they do not apply to.
"""
