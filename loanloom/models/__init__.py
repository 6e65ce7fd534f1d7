"""Model training and evaluation.

Training examples are passed as a DataFrame with a 0/1 ``label`` column and a ``values`` feature
array, where missing features are null.
"""
