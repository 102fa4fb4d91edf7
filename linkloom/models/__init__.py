"""Models that predict missing values and links in linked data.

Models that predict a column take a `held_out` condition. Matching rows get a prediction, but their
true values are never used, so they can serve as an evaluation set.
"""
