"""Factorization of a sparse rating matrix into user and movie vectors.

An *entry* is a row `(rating_id, user_id, movie_id, rating)` without nulls. A model is a table of
*factors* `(side, id, vec)`, where `side` is `w` for a user and `h` for a movie. The dot product
of a user's and a movie's vector predicts the rating.
"""
