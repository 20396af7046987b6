"""Writers: tables, JSON tables, per-batch text snapshots and keyed counters."""
