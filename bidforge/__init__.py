"""bidforge: Spark jobs for a made-to-order manufacturing marketplace.

Raw key/value exports, purchase lines and drawing-analysis files become typed
entity tables, marketplace statistics, bid-likelihood rankings and part-price
estimates.  Every job is a function from DataFrames to DataFrames, so Catalyst
plans the whole chain and the work spreads over the cluster.
"""

__version__ = "0.1.0"
