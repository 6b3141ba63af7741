"""marginscope: order-to-cash profitability analytics on Spark.

Every analysis is a plain function from DataFrames to a lazy DataFrame, built
from Spark's own column expressions so Catalyst plans the whole query and the
same code runs on a laptop or a cluster.

Layout
------
sources     table schemas, loading, publishing and a seeded generator
functions   shared column expressions (money, dates, display formats)
operators   the analyses: order, customer, risk, trend, quality, sketches, models
plans       runnable jobs: load a dataset folder, run an analysis, store results
streaming   Structured Streaming jobs that keep totals current as rows arrive
"""

from marginscope.session import build_session, checkpoint_root, output_root
from marginscope.sources.tables import Tables, load_tables

__all__ = ["Tables", "build_session", "checkpoint_root", "load_tables", "output_root"]
