"""Sparse binary entity-by-item matrices with any number of items, with distributed PCA and k-means.

No per-entity or per-item data is collected to the driver, including centroids and principal axes.
"""
