"""Exact joins, windows, quantiles and searches that tolerate heavy data skew.

These primitives are domain-agnostic. Operators build on them so that they do not each have to
handle hot keys, such as a large city, a high-volume forecaster or a heavily duplicated report.
"""
