"""Analytics for the index and its underlying market.

Functions that take ``members`` read it more than once. Pass ``materialize(select_top_members(panel))``
so that the ranking is computed only once and Spark knows whether the result is small enough to
broadcast.
"""
