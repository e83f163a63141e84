"""Model training, selection and persistence for imbalanced classification.

Use ``pipeline.Recipe`` to fit a single model and ``selection`` for model comparison and hyperparameter tuning.
``features.FeatureSpec`` defines column roles. Classifiers are in ``linear``, ``vote``, ``trees`` and ``mllib``.
Internally, ``training`` prepares the data for all folds at once and ``blocks`` runs the scans shared across models.
"""
