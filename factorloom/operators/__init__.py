"""DataFrame-to-DataFrame transformations.

Data volume grows with the number of stocks, portfolios and fetches, while the calendar stays at a few
hundred dates a year. This is the only size bound that the operators assume:

* the rows of one stock or portfolio, once reduced to one per date, fit in a window partition or an array;
* a table with one row per date is small enough to broadcast;
* stocks per date, fetches per key and rows per basket are unbounded, so they use partial aggregation,
  or their count is checked before they are collected in a single task.
"""
