"""Spark jobs for a movie catalog with user ratings and free-text tags.

Raw data arrives as keyed JSON messages on three topics (movies, ratings,
tags) or as all-string CSV drops. The jobs type and clean those messages,
audit what was dropped, and compute rating and tag reports, catalog
maintenance, activity trends, sketches, samples and simple rating models.

Every job is a lazy DataFrame plan built from Spark's own functions; the
few places that need Python (Unicode normalisation, clustering output) use
Arrow-batched pandas functions.
"""

__version__ = "0.1.0"
