"""Spark ML models trained on the offer explorer.

Both are linear models over hashed categorical features whose cardinality doesn't grow with the data. Training only
sends gradients between machines, and null or unseen values contribute nothing. Company cardinality does grow with the
data, so company effects on the package are stored with the model as a lookup table and joined at scoring time.
"""
