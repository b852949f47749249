"""Models and feature selectors that train on many folds at once.

An experiment grid needs thousands of fits: folds times selectors times inner folds times restarts or
elimination steps. Run separately, each fit would scan the table many times. Instead, every fit is a
:class:`~foldsmith.learning.blocks.View` of one shared table, and a single scan aggregates the moments, gradients
or histograms for all of them. Only these model-sized aggregates leave the executors.
"""
