"""Agglomerative clustering with centroid linkage, and cluster evaluation against labels.

Points have the schema (point_id, features). Clusters have the schema (cluster_id, n, sums): the
minimum point id, the point count, and the element-wise sum of the features.
"""
