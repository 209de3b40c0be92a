"""Clustering operators.

*Points* are DataFrames with a ``features`` column of finite, equal-length vectors; other columns
pass through. *Centroids* are either a DataFrame ``(cluster_id, centroid)`` or a matrix whose row
index is the cluster id.
"""
