"""Copying a finished star into an external relational warehouse over JDBC.

The star in Parquet stays the source of truth; the copy is for analysts' SQL
tools. Tables are written dimensions first, in batches of ``batch_size`` rows
per round trip, by as many parallel connections as the DataFrame has
partitions (capped by ``max_connections``). The copy is not atomic across the
three tables. By default an existing table is an error; pass ``mode`` to
append to or replace the warehouse tables deliberately.
"""

from __future__ import annotations

from brume.sources.star_store import TABLE_ORDER, Star


def export_star(star: Star, url: str, properties: dict[str, str], mode: str = "errorifexists",
                batch_size: int = 10000, max_connections: int = 16, table_prefix: str = "") -> None:
    """Writes ``dim_ville``, ``dim_temps`` then ``fact_aqi`` to the database at ``url``."""
    tables = star.tables()
    for name in TABLE_ORDER:
        df = tables[name]
        if df.rdd.getNumPartitions() > max_connections:
            df = df.coalesce(max_connections)
        (df.write.mode(mode).option("batchsize", batch_size)
         .jdbc(url, table_prefix + name, properties=properties))
