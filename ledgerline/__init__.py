"""ledgerline: sales reporting and data extraction on Spark DataFrames.

Order summaries, regional line-item reports, monthly sales and zero-filled
pivots in exact decimal arithmetic, parameterised SQL templates,
spreadsheet-friendly CSV import and export, table loads with integrity
checks, and stored report runs that can be fetched later.

Every report is a lazy DataFrame plan; Spark's optimizer chooses the
physical strategy, so the same code runs on a laptop or a cluster.
"""

from ledgerline.session import configure, shared_folder
from ledgerline.sources.tables import Tables

__all__ = ["Tables", "configure", "shared_folder"]
