"""DataFrame-to-DataFrame transformations. They write only to scratch tables.

Operators expect missing measurements to be null, as returned by ``sources.tables``, and never NaN.
"""
