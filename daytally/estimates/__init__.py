"""Approximate analytics with bounded cost and known error: sketches, confidence intervals and sampling."""
