"""``pyspark.ml`` stages for preprocessing and binary classification, with grid search for tuning them.

The stages operate on named columns, so keys and labels are preserved alongside the features. A fitted classifier adds
``score``, the probability of class 1, and ``prediction``. All stages, fitted or not, can be saved in a pipeline.
"""
