"""Incremental jobs built on Structured Streaming.

* ``daily_totals``        daily rain per gauge maintained as reading rows arrive,
                          closing each day after an allowed lateness.
* ``incremental_rollup``  the station-year roll-up kept current as gauge files
                          arrive, rewriting only the station-years they touch.
"""
