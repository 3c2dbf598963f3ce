"""Models fitted to the invoice lines: what customers may buy next, who is leaving, how much will sell.

Each model learns from lines before a given day only, so the same function that
forecasts the future can be run on an earlier day and held against what
happened since; every module has a function that does so.
"""
