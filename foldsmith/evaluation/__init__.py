"""Evaluation metrics for prediction tables and logged runs.

Classifier predictions have the columns ``label``, ``prediction`` and ``score`` (the probability of class 1,
which is the positive class). Regressor predictions have ``actual`` and ``predicted``. Every function takes
the grouping columns as ``keys``, such as model and fold, and evaluates all groups in one job.
"""
