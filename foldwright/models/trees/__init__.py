"""Decision trees, forests and boosted trees that share one split criterion over binned features.

Spark ML lacks extra trees, AdaBoost, multiclass boosting and ``min_samples_split``, and it scans all rows
for every level of a deep tree. This package therefore grows its own trees from aggregated histograms.
"""
