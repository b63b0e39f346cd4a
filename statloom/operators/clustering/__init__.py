"""Clustering of deduplicated, weighted points.

`points.collapse` deduplicates a table into weighted points, so repeated vectors add no clustering cost.
Each algorithm returns one row per point and parameter setting with a `cluster` column. `silhouette` scores the
result, and `points.label_rows` joins the cluster labels back to the original rows.
"""
