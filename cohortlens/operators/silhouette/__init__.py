"""Exact and estimated silhouette scores using Euclidean distance.

MLlib's evaluator uses squared distances, which give a different score. A row's score requires
the sum of its distances to each group; the two methods differ only in how they compute those sums.

Both take a materialised DataFrame with a ``features`` array and evaluate several labelings (integer
columns, each assigning the rows to a few groups) in the same passes. They return one row per
``labeling`` and ``label``, with its ``n_rows`` and mean ``silhouette``.
"""

from cohortlens.operators.silhouette.estimate import estimated_silhouette

__all__ = ["estimated_silhouette"]
