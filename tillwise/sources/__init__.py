"""Reading, landing and keeping tables: stored tables, CSV files and landed
lines with quarantine, catalogue type inference, range-partitioned and
snapshot tables, upserts and the partitioned export."""
