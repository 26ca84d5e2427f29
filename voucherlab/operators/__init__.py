"""DataFrame-to-DataFrame building blocks."""

from voucherlab.operators import approx, lookup, quality, reports, scoring, segmentation

__all__ = ["approx", "lookup", "quality", "reports", "scoring", "segmentation"]
