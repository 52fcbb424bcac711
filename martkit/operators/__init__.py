"""DataFrame-in, DataFrame-out operators of the mart.

Operators are lazy: they build plans and trigger no job, except the bounded
``take`` that guards a broadcast (see :func:`martkit.operators.joins.fits_broadcast`).
"""
