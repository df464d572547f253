"""periodica: Spark jobs for periodically published statistical time series.

The library lands raw files as dated snapshots with an audit manifest, picks the
newest snapshot of each dataset, parses whitespace-delimited series text and
population JSON into typed tables, and builds reports over them.  Every step is
a DataFrame transformation; I/O sits at the edges in ``sources`` and ``sinks``.
"""

from periodica.layout import Layout, DEFAULT_LAYOUT

__all__ = ["Layout", "DEFAULT_LAYOUT"]
