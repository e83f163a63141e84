"""Random forests and gradient-boosted trees.

MLlib trains one ensemble at a time, runs several jobs per tree, and supports neither exponential loss nor a leaf limit.
A hyperparameter search needs both, and tens of thousands of trees, so this package trains all ensembles in shared scans:

1. ``binning`` discretises features to bytes using the bin ``edges``, then deduplicates and repartitions the rows.
2. In each scan, tasks build partial ``histograms`` for the open nodes of every ensemble, and Spark aggregates them.
3. ``forest`` and ``boosting`` split the nodes using those histograms and request the next scan.

``forest_trees`` and ``boosted_trees`` define the tree structures, and ``subtrees`` the lower levels of deep forests.
Random values are hashes of a row's content or a node's path, so a model does not depend on the cluster that trains it
or on the other models that share its scans.
"""
