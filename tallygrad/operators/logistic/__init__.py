"""One-vs-rest logistic regression on hashed words, with L2 regularization and no intercept.

An *example* is a row with `tokens` and the targets `y`, one per label. A model is a sparse weight
table `(label, bucket_no, weight)` in which missing rows have weight 0.
"""
