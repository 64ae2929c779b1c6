"""Reusable DataFrame transformations.

Operators expect missing numeric values to be null, never NaN. The readers in ``returnlens.sources`` guarantee
this; pass any other DataFrame through ``returnlens.sources.tables.nan_to_null`` first.
"""
