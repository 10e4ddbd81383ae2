"""ledgerflow: Spark jobs that turn landed delimited files and market snapshots into analysis-ready tables.

Three job families share the package:

* the account ledger (``plans.ledger``): validate dated ``;``-separated files and merge them into a
  per-account daily series in which later files correct earlier ones and gaps carry the last value;
* the extract loader (``plans.landing``): stack CSV objects with differing headers into one typed table
  and replace a database table with it;
* the market store (``plans.market`` and ``plans.quotes``): screen stock listings, rank coins, clean and
  validate quote history, find its gaps and load new data incrementally.

Every job is written with the DataFrame and Structured Streaming APIs, so Catalyst plans it and the work
is spread over the cluster.
"""

__all__ = ["session"]
